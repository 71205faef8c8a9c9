"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint has each bit as most of its shingles' hashes have it, so near
copies differ in few bits. Documents link when their fingerprints differ in at most
``most_bits`` bits; groups are the connected components.

Fingerprints are cut into blocks. Two that are within the radius agree on all but
``most_bits`` blocks, so each distinct fingerprint is sent to one shard for every choice of
agreeing blocks, where a BK-tree holds the shard: children are keyed by their Hamming
distance to the parent, and a search follows only edges within the radius. The tree travels
to its queries by shuffle; a copy of all trees on every executor would grow with the corpus.

A shard with too many fingerprints is dealt anew by narrower blocks, which leave so few free
bits that no shard can exceed 256 fingerprints. Nothing is capped or left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonearm.llm.components import connected_components
from tonearm.llm.schemas import extended
from tonearm.session import materialize
from tonearm.sources.tables import read_table

MOST_IN_A_SHARD = 256
NARROW_BITS = 8  # free bits that leave MOST_IN_A_SHARD values at most


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number; 0 without words.

    Words are parted by ASCII white space and compared with A-Z in lower case. A text of fewer
    words than a shingle is one shingle.
    """
    import numpy as np
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(run), seed) for run in runs], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, *also: str) -> DataFrame:
    """``doc_id``, the columns named in ``also`` and ``fingerprint`` (long) of every row."""
    names = ["doc_id", *also]

    def of(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            values = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], pa.array(values, pa.int64())],
                                             names=[*names, "fingerprint"])

    return docs.select("doc_id", "text", *also).mapInArrow(
        of, extended(docs.select(*names).schema, fingerprint=T.LongType()))


class BKTree:
    """Numbers by Hamming distance: each child hangs on the edge of its distance to the parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        at, new = 0, len(self.values)
        self.values.append(value)
        self.children.append({})
        while at != new:
            at = self.children[at].setdefault((self.values[at] ^ value).bit_count(), new)

    def near(self, value: int, radius: int) -> list[int]:
        """Places of the numbers within the radius, in the order they were added."""
        found, open_ = [], [0] if self.values else []
        while open_:
            at = open_.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                found.append(at)
            edges = self.children[at]
            open_ += [edges[d] for d in range(distance - radius, distance + radius + 1) if d in edges]
        return sorted(found)


def block_masks(blocks: int, most_bits: int) -> list[int]:
    """A mask for each choice of blocks on which two fingerprints within the radius can agree."""
    ends = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, blocks - most_bits)]


def shard_links(values: DataFrame, masks: list[int], most_bits: int, most: int) -> DataFrame:
    """Links within the shards of ``doc_id, fingerprint`` rows with distinct fingerprints.

    A row ``doc_id, other`` links two documents; one row for each link that joins two groups of
    the shard is enough. Rows with a null ``other`` are the members of shards larger than ``most``.
    """

    def link(ids: list[int], prints: list[int]) -> list[tuple]:
        if len(ids) > most:
            return [(i, None, p) for i, p in zip(ids, prints, strict=True)]
        tree, group, links = BKTree(), list(range(len(ids))), []

        def head(at: int) -> int:
            while group[at] != at:
                group[at] = at = group[group[at]]
            return at

        for at, value in enumerate(prints):
            bits = value % (1 << 64)
            for other in tree.near(bits, most_bits):
                if head(other) != head(at):
                    group[head(other)] = head(at)
                    links.append((ids[at], ids[other], value))
            tree.add(bits)
        return links

    def search(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        def columns(links: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*links, strict=True) if links else ([], [], []))],
                names=["doc_id", "other", "fingerprint"])

        held: list[np.ndarray] = []  # the shard that the last batch ended in
        for batch in (b for b in batches if b.num_rows):
            rows = np.array([np.asarray(c) for c in batch.columns])
            held.append(rows)
            if (rows[:2, 0] == held[0][:2, 0]).all() and (rows[:2, -1] == rows[:2, 0]).all():
                continue
            rows = np.concatenate(held, axis=1)
            starts = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
            starts = np.concatenate([[0], starts])
            held = [rows[:, starts[-1]:]]
            several = np.flatnonzero(np.diff(starts) > 1)
            yield columns([x for k in several for x in link(*rows[2:, starts[k]:starts[k + 1]].tolist())])
        if held:
            yield columns(link(*np.concatenate(held, axis=1)[2:].tolist()))

    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed]))
    return (values.select(keys.alias("choice", "shard"), "doc_id", "fingerprint")
            .select(F.col("choice").cast("long"), "shard", "doc_id", "fingerprint")
            .repartition("choice", "shard").sortWithinPartitions("choice", "shard", "fingerprint")
            .mapInArrow(search, "doc_id bigint, other bigint, fingerprint bigint"))


def fingerprint_groups(prints: DataFrame, most_bits: int) -> DataFrame:
    """``fingerprint`` and ``component_id``, the least ``doc_id`` of its group, for each distinct
    fingerprint of ``doc_id, fingerprint`` rows that have an id."""
    first = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("doc_id"))
    found = materialize(shard_links(first, block_masks(most_bits + 3, most_bits), most_bits, MOST_IN_A_SHARD))
    crowded = found.where("other is null").select("doc_id", "fingerprint").distinct()
    narrow = shard_links(crowded, block_masks(64 * most_bits // NARROW_BITS, most_bits), most_bits, MOST_IN_A_SHARD)
    groups = connected_components(found.union(narrow).where("other is not null").select("doc_id", "other"))
    return (first.withColumnRenamed("doc_id", "node").join(groups, "node", "left")
            .select("fingerprint", F.coalesce("root", "node").alias("component_id")))


def simhash_groups(docs: DataFrame, shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint`` (long) and ``component_id``, the least ``doc_id`` of the group.

    ``doc_id`` is a whole number; rows without one are in no group (a null ``component_id``).
    Null and empty texts have fingerprint 0 and link like any other; repeated rows come back
    repeated; other columns are ignored; an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle))
    return (prints.join(fingerprint_groups(prints, most_bits), "fingerprint", "left")
            .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def without_near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group, the one with the least ``doc_id``.

    Where an id comes with several texts, each is judged by its own group. Rows that repeat both
    id and text count as one document. Rows without an id are in no group and stay. Other
    columns stay as they are; the column name ``_row`` is reserved.
    """
    docs = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    prints = materialize(fingerprints(docs, shingle, "_row"))
    # one row a fingerprint before the join, so a text with many copies makes no large partition
    first = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min(F.struct("doc_id", "_row")).alias("first"))
    kept = (first.join(fingerprint_groups(prints, most_bits), "fingerprint")
            .groupBy("component_id").agg(F.min("first").alias("first")).select("first._row")
            .union(prints.where("doc_id is null").select("_row")))
    # repeats meet in the partition where the join left them
    return docs.join(kept, "_row", "left_semi").dropDuplicates(["doc_id", "_row"]).drop("_row")


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, tables_dir, "documents", ["doc_id", "text"])).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
