"""The ``<SEP>``-separated track catalogue: track id, song id, artist and title per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATOR = "<SEP>"
CATALOGUE_COLUMNS = ["track_id", "song_id", "artist_name", "title"]
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def parse_catalogue_line(line: Column) -> list[Column]:
    """Strip white space from both ends, split on the literal separator; no quoting, and an
    empty field is the empty string."""
    fields = F.split(F.regexp_replace(line, _EDGE_SPACE, ""), "<SEP>", -1)
    return [F.coalesce(F.get(fields, i), F.lit("")).alias(name) for i, name in enumerate(CATALOGUE_COLUMNS)]


def read_track_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<SEP>`` catalogue text files into track, song, artist and title."""
    return spark.read.text(path).select(*parse_catalogue_line(F.col("value")))
