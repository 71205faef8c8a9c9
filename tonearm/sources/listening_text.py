"""Delimited listening lines and the legacy tuple-text formats of encoded plays.

Raw deliveries are one ``user<sep>song<sep>count`` line each, tab-separated in ``.tsv``
files and comma-separated in ``.csv`` files. Parsing never drops a line silently: each
line ends up either as a typed row or in a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.parse import ascii_uint_to_int, strip_tuple_text, trim_ends

PLAY_SCHEMA = "user_id string, song_id string, play_count int"
REJECT_COLUMNS = ["line_no", "source_file", "line", "reason"]
VALID_COLUMNS = ["line_no", "user_id", "song_id", "play_count"]


def _fields(trimmed: Column, file_name: Column) -> Column:
    return (
        F.when(file_name.endswith(".tsv"), F.split(trimmed, "\t", -1))
        .when(file_name.endswith(".csv"), F.split(trimmed, ",", -1))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_no, source_file, line`` into typed fields plus a rejection ``reason``.

    ``reason`` is null for a valid line. A line is valid when, after dropping one leading
    byte-order mark and trimming spaces, tabs, CR and LF at both ends, it splits on its
    file's separator into exactly three fields, the ids are non-empty and the count is
    ASCII digits no larger than 2^31 - 1. Inner fields are not trimmed.
    """
    text = F.regexp_replace(F.col("line"), "^\ufeff", "")
    trimmed = trim_ends(text)
    fields = _fields(trimmed, F.col("source_file"))
    count = ascii_uint_to_int(F.get(fields, 2))
    reason = (
        F.when(fields.isNull(), F.lit("unknown file type"))
        .when(trimmed == "", F.lit("blank line"))
        .when(F.size(fields) != 3, F.lit("wrong number of fields"))
        .when((F.get(fields, 0) == "") | (F.get(fields, 1) == ""), F.lit("empty id"))
        .when(~F.get(fields, 2).rlike(r"\A[0-9]+\z"), F.lit("count not ascii digits"))
        .when(count.isNull(), F.lit("count out of range"))
    )
    return lines.select(
        "line_no",
        "source_file",
        "line",
        F.get(fields, 0).alias("user_id"),
        F.get(fields, 1).alias("song_id"),
        count.alias("play_count"),
        reason.alias("reason"),
    )


def valid_lines(classified: DataFrame) -> DataFrame:
    """The typed rows of the valid lines."""
    return classified.where(F.col("reason").isNull()).select(*VALID_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The rejected lines with their reasons."""
    return classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def fail_on_rejects(classified: DataFrame) -> DataFrame:
    """Strict mode: the job fails on the first malformed line instead of quarantining it."""
    check = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit("malformed listening line "), F.col("line_no").cast("string"),
                               F.lit(": "), F.col("reason"))),
    )
    return classified.where(F.coalesce(check.cast("boolean"), F.lit(True)))


def write_classified(classified: DataFrame, out_dir: str) -> dict[str, str]:
    """Write valid rows and quarantined lines in one pass, as ``outcome=valid|rejected``."""
    outcome = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    classified.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(out_dir)
    return {"valid": f"{out_dir}/outcome=valid", "rejected": f"{out_dir}/outcome=rejected"}


def read_delimited_plays(spark: SparkSession, path: str, sep: str = "\t", strict: bool = True) -> DataFrame:
    """Headerless user/song/count text files: fail on malformed rows, or leave them to :func:`rejected_plays`."""
    reader = spark.read.schema(PLAY_SCHEMA).option("sep", sep).option("quote", "")
    reader = reader.option("mode", "FAILFAST" if strict else "DROPMALFORMED")
    return reader.csv(path)


def rejected_plays(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """``source_file, line, reason`` of the rows that reading delimited plays without ``strict`` leaves out."""
    fields = F.split("line", F.concat(F.lit("\\Q"), F.lit(sep), F.lit("\\E")), -1)
    count = F.get(fields, 2)
    is_count = (count == "") | (count.rlike(r"\A[+-]?[0-9]+\z") & count.try_cast("int").isNotNull())
    reason = F.when(F.size(fields) != 3, "wrong number of fields").when(~is_count, "count not a number in range")
    lines = read_lines(spark, path).withColumn("source_file", F.input_file_name()).where(F.trim("line") != "")
    return lines.select("source_file", "line", reason.alias("reason")).where("reason is not null")


# --- legacy tuple text --------------------------------------------------------------------

def encoded_tuple_line(inner_sep: str = ",") -> Column:
    """``((U, 'A,B,C'), S)`` from ``user_idx, user_id, song_id, play_count, song_idx``."""
    fmt = "((%d, '%s" + inner_sep + "%s" + inner_sep + "%d'), %d)"
    return F.format_string(fmt, "user_idx", "user_id", "song_id", "play_count", "song_idx")


def parse_encoded_line(line: Column, strict: bool = True) -> tuple[Column, Column, Column]:
    """(user_idx, play_count, song_idx) from a tuple line with ',' or the two characters
    backslash-t between the inner fields."""
    fields = F.split(strip_tuple_text(line), r",|\\t", -1)

    def number(i: int) -> Column:
        text = F.get(fields, i)
        parsed = text.try_cast("int")
        if not strict:
            return parsed
        return F.when(parsed.isNull(), F.raise_error(F.concat(F.lit("unparsable tuple line: "), line))).otherwise(parsed)

    return number(0), number(3), number(4)


def song_mapping_line() -> Column:
    """``('SONG_ID', IDX)`` from ``song_id, song_idx``."""
    return F.format_string("('%s', %d)", "song_id", "song_idx")


def parse_song_mapping(line: Column) -> tuple[Column, Column]:
    """(song_id, song_idx) from a ``('SONG', IDX)`` line."""
    fields = F.split(strip_tuple_text(line), ",", -1)
    return F.get(fields, 0), F.get(fields, 1).cast("long")


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a one-column frame as a text folder (one part file when ``single_file``)."""
    out = lines.repartition(1) if single_file else lines
    out.write.text(path)
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text folder as one ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")
