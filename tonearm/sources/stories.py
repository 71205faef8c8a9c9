"""Stored story-search responses: decoding JSON pages, and the CSV export sink.

A stored fetch is usable when it succeeded (HTTP 200) and its body is a JSON object
with a ``hits`` array. Error pages, throttling replies and bodies cut off mid-text decode
to a null ``hits`` and are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HIT_FIELDS = [
    ("title", T.StringType()),
    ("url", T.StringType()),
    ("points", T.LongType()),
    ("num_comments", T.LongType()),
    ("author", T.StringType()),
    ("created_at_i", T.LongType()),
    ("objectID", T.StringType()),
]

EXPORT_COLUMNS = ["title", "url", "points", "num_comments", "author", "created_at", "objectID"]


def page_schema(hit_fields: list[str] | None = None) -> T.StructType:
    """Schema of a result page; naming only the needed hit fields keeps parsing lean."""
    wanted = [f for f in HIT_FIELDS if hit_fields is None or f[0] in hit_fields]
    hit = T.StructType([T.StructField(n, t) for n, t in wanted])
    return T.StructType([
        T.StructField("nbHits", T.LongType()),
        T.StructField("hits", T.ArrayType(hit)),
    ])


def parse_pages(pages: DataFrame, hit_fields: list[str] | None = None) -> DataFrame:
    """Every fetch with its decoded page in column ``page`` (``nbHits``, ``hits``) and whether it ``is_usable``."""
    # read as the only element of an array: text after the object, or a second one, is then an error
    one = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(page_schema(hit_fields)),
                      {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    parsed = pages.withColumn("_pages", one).withColumn("page", F.get("_pages", F.lit(0)))
    usable = (F.col("http_status") == 200) & (F.size("_pages") == 1) & F.col("page.hits").isNotNull()
    return parsed.withColumn("is_usable", F.coalesce(usable, F.lit(False))).drop("body", "_pages")


def decode_pages(pages: DataFrame, hit_fields: list[str] | None = None) -> DataFrame:
    """Usable fetches with their decoded page in column ``page`` (``nbHits``, ``hits``)."""
    return parse_pages(pages, hit_fields).where("is_usable").drop("is_usable")


def explode_hits(decoded: DataFrame, keep: list[str]) -> DataFrame:
    """One row per hit: the ``keep`` columns of the fetch, ``position`` and the hit fields."""
    exploded = decoded.select(*keep, F.posexplode("page.hits").alias("position", "hit"))
    return exploded.select(*keep, F.col("position").cast("int").alias("position"), "hit.*")


def write_stories_csv(stories: DataFrame, path: str, single_file: bool = False) -> str:
    """UTF-8 CSV with a header; fields with commas, quotes or line breaks are quoted and
    inner quotes doubled. Surrounding white space is kept as it is."""
    out = stories.repartition(1) if single_file else stories
    (
        out.write
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_stories_csv(spark, path: str) -> DataFrame:
    """Read an export written by :func:`write_stories_csv` back with its types."""
    schema = "title string, url string, points long, num_comments long, author string, created_at string, objectID string"
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
