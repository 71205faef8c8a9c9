"""Jobs that read and write the raw and legacy text formats of listening data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonearm.functions.parse import INT_MAX
from tonearm.operators import plays as P
from tonearm.operators.reach import reach, summarise
from tonearm.plans.listening import BINARY_FEEDBACK_SQL, DENSE_SONG_IDS_SQL, ENCODED_PLAYS_SQL, PLAY_COLUMNS
from tonearm.session import work_path
from tonearm.sources import listening_text as LT
from tonearm.sources.tables import read_table

LINE_COLUMNS = ["line_no", "source_file", "line"]

# Valid lines stated in SQL: BOM dropped, ends trimmed, the file's separator, three fields,
# non-empty ids and an ASCII-digit count that fits in 32 bits.
INGEST_TRIPLET_LINES_SQL = f"""
WITH t AS (
  SELECT line_no, source_file,
         regexp_replace(regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '^[ \\t\\r\\n]+', ''), '[ \\t\\r\\n]+$', '') AS s
  FROM triplet_lines),
f AS (
  SELECT line_no, CASE WHEN suffix(source_file, '.tsv') THEN string_split(s, chr(9))
                       WHEN suffix(source_file, '.csv') THEN string_split(s, ',') END AS f, s
  FROM t)
SELECT line_no, f[1] AS user_id, f[2] AS song_id, f[3]::INTEGER AS play_count
FROM f
WHERE f IS NOT NULL AND s <> '' AND len(f) = 3 AND f[1] <> '' AND f[2] <> ''
  AND regexp_full_match(f[3], '[0-9]+') AND f[3]::HUGEINT <= {INT_MAX}
"""


def ingest_triplet_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         strict: bool = False) -> DataFrame:
    """Parse delivered lines into typed rows and a quarantine of rejected lines.

    Both outcomes are written in one pass under ``out_dir`` (``outcome=valid`` and
    ``outcome=rejected``, the latter with ``line_no, source_file, line, reason``).
    With ``strict`` the job fails on the first malformed line instead. Returns the
    valid rows as written.
    """
    lines = read_table(spark, tables_dir, "triplet_lines", LINE_COLUMNS)
    classified = LT.classify_lines(lines)
    if strict:
        classified = LT.fail_on_rejects(classified)
    out_dir = out_dir or work_path(spark, "ingested_lines", unique=True)
    LT.write_classified(classified, out_dir)
    # with its schema, so that an empty delivery reads back as an empty table
    written = spark.read.schema(T.StructType([*classified.schema, T.StructField("outcome", T.StringType())])).parquet(out_dir)
    return written.where(F.col("outcome") == "valid").select(*LT.VALID_COLUMNS)


ENCODED_TUPLE_LINES_SQL = f"""
SELECT '((' || user_idx || ', ''' || user_id || ',' || song_id || ',' || play_count || '''), ' || song_idx || ')' AS line
FROM ({ENCODED_PLAYS_SQL})
"""


def _encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    encoded, _, _ = P.encoded_valid_plays(read_table(spark, tables_dir, "taste_triplets", PLAY_COLUMNS))
    return encoded


def encoded_tuple_lines(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                        single_file: bool = False, inner_sep: str = ",") -> DataFrame:
    """Render encoded plays as ``((U, 'user,song,count'), S)`` lines and write them as a
    text folder (one file when ``single_file``). Returns the lines as written."""
    lines = _encoded(spark, tables_dir).select(LT.encoded_tuple_line(inner_sep).alias("line"))
    out_path = out_path or work_path(spark, "encoded_tuple_lines", unique=True)
    LT.write_lines(lines, out_path, single_file)
    return LT.read_lines(spark, out_path)


PARSE_ENCODED_LINES_SQL = BINARY_FEEDBACK_SQL


def parse_encoded_lines(spark: SparkSession, tables_dir: str, inner_sep: str = ",",
                        strict: bool = True) -> DataFrame:
    """Write encoded plays as tuple text, read it back as binary ratings.

    ``inner_sep`` may be ',' or the two characters backslash-t; both parse the same.
    """
    lines = encoded_tuple_lines(spark, tables_dir, inner_sep=inner_sep)
    return parse_encoded_text(lines, strict)


def parse_encoded_text(lines: DataFrame, strict: bool = True) -> DataFrame:
    """``user_idx, song_idx, rating`` (1 when the count is at least 3) from tuple lines."""
    user_idx, play_count, song_idx = LT.parse_encoded_line(F.col("line"), strict)
    parsed = lines.select(user_idx.alias("user_idx"), song_idx.alias("song_idx"), play_count.alias("play_count"))
    if not strict:
        parsed = parsed.dropna()
    return parsed.select("user_idx", "song_idx", P.binary_rating(F.col("play_count")).alias("rating"))


PARSE_SONG_MAPPING_LINES_SQL = f"""
SELECT rtrim(replace(song_id, ' ', ''), ' ') AS song_id, song_idx::BIGINT AS song_idx FROM ({DENSE_SONG_IDS_SQL})
"""


def parse_song_mapping_lines(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the song dictionary as ``('SONG', IDX)`` text and read it back."""
    valid = P.valid_plays(read_table(spark, tables_dir, "taste_triplets", PLAY_COLUMNS))
    songs = P.song_dictionary(valid)
    out_path = out_path or work_path(spark, "song_mapping_lines", unique=True)
    LT.write_lines(songs.select(LT.song_mapping_line().alias("line")), out_path)
    song_id, song_idx = LT.parse_song_mapping(F.col("line"))
    return LT.read_lines(spark, out_path).select(song_id.alias("song_id"), song_idx.alias("song_idx"))


def listeners_reached_by_delivery(spark: SparkSession, tables_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Estimated distinct listeners on the valid lines of each delivered file, and of all files up to it by name.

    A summary of a few kilobytes for each file is added to ``summary_dir``, by default a fresh folder of the shared work
    area. The counts come from all summaries there, so a later delivery is counted together with earlier
    ones without their lines. Adding the same lines again changes nothing.
    """
    classified = LT.classify_lines(read_table(spark, tables_dir, "triplet_lines", LINE_COLUMNS))
    heard = classified.select("source_file", F.when(F.col("reason").isNull(), F.col("user_id")).alias("user_id"))
    summary_dir = summary_dir or work_path(spark, "listener_summaries", unique=True)
    summarise(heard, "source_file", "user_id").write.mode("append").parquet(summary_dir)
    counted = reach(spark.read.parquet(summary_dir), "source_file")
    return counted.select("source_file", F.col("reached").alias("n_listeners"), F.col("reached_so_far").alias("n_listeners_so_far"))
