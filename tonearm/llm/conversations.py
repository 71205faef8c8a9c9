"""Repair of the turn order of conversations.

A conversation should be an optional system turn and then turns of a user and an assistant in
alternation. Blank and repeated turns have to go; others are kept, given another role or deleted,
and empty turns are inserted, at the lowest cost (see ``audits``).

The audit sees no texts, only what is wrong with each turn. A second pass applies it to the
texts. Both read each conversation's turns in order as a stream, so no conversation is held as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonearm.llm.audits import Audit
from tonearm.llm.schemas import as_batches, extended, rows_of
from tonearm.session import materialize

SPACES = " \t\n\x0b\x0c\r"
LEGAL_PAIRS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one task and in order: by turn, nulls first, then role and content."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "digest")


def _prepared(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text")).withColumn(
        "digest", F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))))


def audit_turns(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored, a null role or text counts as
    empty. Returns ``conv_id``, the number of ``gaps`` between the first and last turn number, of
    ``blank``, ``duplicate`` and ``truncated`` turns (each turn counts for its first fault), of
    ``illegal`` neighbours, the ``cost`` and the ``audit``: K, R, D and I for each turn kept, renamed,
    deleted and inserted. Turns of the same number go by role and content; those without a number
    come first. Rows without a ``conv_id`` form a conversation of their own; an empty table gives none.
    """
    rows = _prepared(turns)
    said: Column = F.rtrim("text", F.lit(SPACES))
    flags = rows.select("conv_id", "turn", "role", "digest", (said == "").alias("blank"),
                        (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    schema = extended(rows.select("conv_id").schema, **dict.fromkeys(COUNTS, T.LongType()), audit=T.StringType())

    def audit(batches: Iterator) -> Iterator:
        def results() -> Iterator[tuple]:
            for conv_id, group in groupby(rows_of(batches), key=lambda row: row[0]):
                edits, seen, before = Audit(), set(), None
                first = last = None
                numbers = blanks = duplicates = truncations = illegal = 0
                for _, turn, role, digest, blank, truncated in group:
                    if turn is not None and turn != last:
                        first, last, numbers = turn if first is None else first, turn, numbers + 1
                    illegal += before is not None and before + role[:1] not in LEGAL_PAIRS
                    duplicate, truncated = not blank and digest in seen, truncated and not blank and digest not in seen
                    seen.add(digest)
                    before = role[:1]
                    blanks, duplicates, truncations = blanks + blank, duplicates + duplicate, truncations + truncated
                    edits.add(before, blank or duplicate, truncated)
                gaps = last - first + 1 - numbers if numbers else 0
                yield conv_id, gaps, blanks, duplicates, truncations, illegal, *edits.result()

        yield from as_batches(results(), schema)

    return _in_order(flags).mapInArrow(audit, schema)


def apply_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, each conversation in one task and in order.

    Returns ``conv_id, position`` (from 0), ``edit, role, text``; inserted turns have an empty text. Every
    conversation of ``turns`` needs its row in ``audits``; one whose turns are all deleted gives no rows.
    """
    rows = _prepared(turns).withColumn("audited", F.lit(True))
    edits = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.col("audit").alias("text"), F.lit(None).cast("binary").alias("digest"), F.lit(False).alias("audited"))
    schema = extended(rows.select("conv_id").schema, position=T.LongType(), edit=T.StringType(), role=T.StringType(),
                      text=T.StringType())

    def edit(batches: Iterator) -> Iterator:
        def repaired() -> Iterator[tuple]:
            for conv_id, group in groupby(rows_of(batches), key=lambda row: row[0]):
                position, before = 0, ""
                for letter in next(group)[3]:
                    role, text = ("", "") if letter == "I" else next(group)[2:4]
                    if letter == "D":
                        continue
                    if letter != "K":
                        role = ROLES["a" if before == "u" else "u"]
                    yield conv_id, position, letter, role, text
                    position, before = position + 1, role[:1]

        yield from as_batches(repaired(), schema, most_rows=200)

    return _in_order(edits.union(rows), "audited").mapInArrow(edit, schema)


def _checksums(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines; takes the rows in the order that :func:`apply_audits` gives."""
    schema = extended(repaired.select("conv_id").schema, repaired_sha256=T.StringType())

    def hashed(batches: Iterator) -> Iterator:
        def sums() -> Iterator[tuple]:
            for conv_id, group in groupby(rows_of(batches), key=lambda row: row[0]):
                digest = hashlib.sha256()
                for _, position, _, role, text in group:
                    digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
                yield conv_id, digest.hexdigest()

        yield from as_batches(sums(), schema)

    return repaired.mapInArrow(hashed, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each ``conv_id`` of ``conversations``: the columns of :func:`audit_turns` and the repaired text's checksum.

    A conversation without turns has zeros, an empty audit and the checksum of an empty text.
    """
    audits = materialize(audit_turns(turns))
    found = (audits.unionByName(_checksums(apply_audits(turns, audits)), allowMissingColumns=True)
             .unionByName(conversations.select("conv_id"), allowMissingColumns=True))
    values = {**dict.fromkeys(COUNTS, F.lit(0)), "audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    # at most one row of a conversation has a value in each column
    return found.groupBy("conv_id").agg(*[F.coalesce(F.max(name), value).alias(name) for name, value in values.items()])
