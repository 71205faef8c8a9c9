"""Removing runs of lines that repeat within or across documents.

The corpus is a sequence of line ids, and a suffix array over it is built by distributed
prefix doubling. A round sorts the positions by the rank of their next 2^k lines and of the
2^k lines after those, which ranks them by 2^(k+1) lines. Positions of equal rank form an
interval of the suffix array with that longest common prefix. Any stretch of 2^k to 2^(k+1) lines is
told by the ranks of its first and its last 2^k lines, so these intervals show for every stretch
whether it occurs before.

A maximal repeated run with enough words is covered by its shortest stretches with enough words, one from each
line on and one up to each line. So only these are looked up. The first copy in corpus order stays; lines of
later copies go. Each stretch counts on its own: two copied ones that meet don't make up a longer copy.

Positions whose run occurs once drop out of the sort, so only repeated text is carried on.
Everything runs as DataFrame operations; frequent lines are counted before they are shuffled,
and joins on them are left to Spark's handling of skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonearm.session import materialize
from tonearm.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def repeated(positions: DataFrame) -> DataFrame:
    """Positions whose pair ``a, b`` occurs again, with its ``rank`` and whether it is ``later``
    than the first copy in corpus order. Other columns stay."""
    here = F.struct("doc_id", "row", "line")
    groups = (positions.groupBy("a", "b").agg(F.count(F.lit(1)).alias("copies"), F.min(here).alias("first"))
              .where("copies > 1").repartitionByRange("a", "b").sortWithinPartitions("a", "b"))
    # ranges in order and rows in order within them: the generated ids rise with (a, b)
    ranks = materialize(groups.select("a", "b", "first", F.monotonically_increasing_id().alias("rank")))
    return materialize(positions.join(ranks, ["a", "b"])
                       .withColumn("later", ~here.eqNullSafe(F.col("first"))).drop("a", "b", "first"))


def shortest_stretches(lines: DataFrame, least_words: int) -> DataFrame:
    """``doc_id, row, line, length``: from each line on, and up to each line, the shortest stretch of neighbouring
    ``lines`` with at least ``least_words`` words."""
    in_order = Window.partitionBy("row").orderBy("line")
    island = lines.withColumn("island", F.col("line") - F.row_number().over(in_order))
    so_far = F.sum("words").over(Window.partitionBy("row", "island").orderBy("line"))
    # a stretch from one line to another has enough words where the start's mark isn't above the end's
    marks = island.withColumn("so_far", so_far).select("doc_id", "row", "island", "line", F.explode(F.array(
        F.struct((F.col("so_far") - F.col("words") + least_words).alias("mark"), F.lit(0).alias("is_end")),
        F.struct(F.col("so_far").alias("mark"), F.lit(1).alias("is_end")))).alias("at")).select("doc_id", "row", "island", "line", "at.*")
    starts, ends = F.when(F.col("is_end") == 0, F.col("line")), F.when(F.col("is_end") == 1, F.col("line"))
    same = Window.partitionBy("row", "island")
    up, down = same.orderBy("mark", "is_end"), same.orderBy(F.desc("mark"), F.desc("is_end"))
    reach = (F.max(starts).over(up.rowsBetween(Window.unboundedPreceding, 0)), F.min(ends).over(down.rowsBetween(Window.unboundedPreceding, 0)))
    found = marks.select("doc_id", "row", F.coalesce(starts, reach[0]).alias("line"), F.coalesce(ends, reach[1]).alias("last"))
    return found.where("line is not null and last is not null").distinct().select(
        "doc_id", "row", "line", (F.col("last") + 1 - F.col("line")).alias("length"))


def repeated_runs(docs: DataFrame, least_words: int) -> DataFrame:
    """``row, start, end``: runs of lines (``end`` excluded) that are later copies, per row of ``docs``."""
    line = F.posexplode(F.split("text", "\n")).alias("line", "content")
    positions = docs.where("text is not null").select("doc_id", "row", line).select(
        "doc_id", "row", "line", F.xxhash64("content").alias("a"), F.length("content").cast("long").alias("b"),
        F.regexp_count("content", F.lit(WORD)).alias("words"))
    level = repeated(positions).dropDuplicates(["row", "line"])
    asked = materialize(shortest_stretches(level, least_words))
    longest = asked.agg(F.max("length")).first()[0] or 0
    copies, span = asked.select("row", F.col("line").alias("start"), F.col("line").alias("end")).limit(0), 1
    while span <= longest:
        ranks = level.select("row", "line", "rank")
        last = ranks.select("row", (F.col("line") + span).alias("end"), F.col("rank").alias("last_rank"))
        told = (asked.where(F.col("length").between(span, 2 * span - 1)).withColumn("end", F.col("line") + F.col("length"))
                .join(ranks, ["row", "line"]).join(last, ["row", "end"]))
        found = repeated(told.select("doc_id", "row", "line", "end", F.col("rank").alias("a"), F.struct("length", "last_rank").alias("b")))
        copies = copies.union(found.where("later").select("row", "line", "end"))
        after = ranks.select("row", (F.col("line") - span).alias("line"), F.col("rank").alias("b"))
        level = repeated(level.select("doc_id", "row", "line", F.col("rank").alias("a")).join(after, ["row", "line"]))
        span *= 2
    in_order = Window.partitionBy("row").orderBy("start")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # stretches that share lines or touch are removed as one
    joined = (copies.groupBy("row", "start").agg(F.max("end").alias("end"))
              .withColumn("begins", F.when(reach >= F.col("start"), 0).otherwise(1))
              .withColumn("run", F.sum("begins").over(in_order)))
    return joined.groupBy("row", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def without_repeated_lines(docs: DataFrame, least_words: int = 10) -> DataFrame:
    """``docs`` without later copies of line runs, and ``removed_lines``, their number.

    A run is a stretch of lines with at least ``least_words`` words that occurs before as a whole;
    shorter ones, such as lone blank lines and headings, stay. Copies are told by ``doc_id`` (nulls first) and
    line order. Every row comes back: a document made up of copies keeps an empty text, a null
    text stays null. Rows that repeat both ``doc_id`` and ``text`` count as one document. Other
    columns stay; one called ``removed_lines`` is replaced.
    """
    docs = docs.drop("removed_lines")
    row = F.xxhash64("doc_id", "text")
    runs = repeated_runs(docs.select("doc_id", "text", row.alias("row")), least_words)
    runs = runs.groupBy(F.col("row").alias("_row")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_runs"))
    gaps = F.zip_with(F.array_prepend("_runs.end", F.lit(0)), F.array_append("_runs.start", F.size("_lines")),
                      lambda start, end: F.slice("_lines", start + 1, end - start))
    kept = F.array_join(F.flatten(gaps), "\n")
    removed = F.expr("aggregate(_runs, 0L, (n, run) -> n + run.end - run.start)")
    return (docs.withColumn("_row", row).join(runs, "_row", "left")
            .withColumn("_lines", F.when(F.col("_runs").isNotNull(), F.split("text", "\n")))
            .withColumn("text", F.when(F.col("_runs").isNotNull(), kept).otherwise(F.col("text")))
            .withColumn("removed_lines", F.coalesce(removed, F.lit(0)).cast("long"))
            .drop("_row", "_runs", "_lines"))


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the line runs that earlier documents already have."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
