"""Packing tokenised documents into sequences of a fixed length.

Every document becomes its token ids plus an end id. Documents longer than a sequence are
cut into full sequences behind one shorter first piece; nothing else is cut. Pieces are then
placed by bounded-space online best-fit: a task keeps a fixed number of open sequences in a
bitset keyed by free space, puts each piece where it leaves the least room, and closes the
fullest sequence when it needs a new one and the limit is reached.

Tasks pack independently, so a run costs one shuffle of small rows (a piece and its digest)
and loses at most the room in the sequences that are open when a task ends.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonearm.llm.schemas import extended
from tonearm.llm.tokens import Vocabulary, read_vocabulary
from tonearm.sources.tables import read_table

DOCUMENTS_PER_BLOCK = 500


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, length: int = 1024, end_id: int = 2) -> DataFrame:
    """Token ids of each document, cut into pieces of at most ``length`` ids.

    Returns ``doc_id, piece, start, length, ids``: ``ids`` holds little-endian unsigned
    32-bit numbers, ``start`` the number of the document's ids before the piece. A null text
    counts as empty and yields the end id alone; repeated rows yield repeated pieces; other
    columns are ignored.
    """

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encode = vocabulary.encoder()
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_PER_BLOCK):
                block = batch.slice(at, DOCUMENTS_PER_BLOCK)
                source, piece, start, size, ids = [], [], [], [], []
                for row, text in enumerate(block.column(1).to_pylist()):
                    tokens = [*encode(text), end_id]
                    packed = array("I", tokens).tobytes()
                    cuts = [0, *range(len(tokens) % length or length, len(tokens) + 1, length)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        source.append(row)
                        piece.append(k)
                        start.append(a)
                        size.append(b - a)
                        ids.append(packed[4 * a:4 * b])
                columns = [block.column(0).take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()),
                           pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


class OpenSequences:
    """Open sequences by free space; ``place`` answers with a sequence number and an offset."""

    def __init__(self, capacity: int, most_open: int) -> None:
        self.capacity, self.most_open = capacity, most_open
        self.by_free: dict[int, list[int]] = {}
        self.frees = 0  # bit n is set while some open sequence has n free places
        self.open = self.begun = 0

    def _take(self, free: int) -> int:
        same = self.by_free[free]
        number = same.pop()
        if not same:
            self.frees ^= 1 << free
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.frees >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.begun
            self.begun += 1
            if length < free and self.open >= self.most_open:
                self._take((self.frees & -self.frees).bit_length() - 1)  # the fullest closes
        if left := free - length:
            self.by_free.setdefault(left, []).append(number)
            self.frees |= 1 << left
            self.open += 1
        return number, self.capacity - free


def pack(pieces: DataFrame, capacity: int = 1024, most_open: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is 1 to ``capacity``.

    All columns travel with the piece. Columns already called ``sequence_id`` or ``offset``
    are replaced. The order in which pieces arrive is a hash of ``doc_id`` and ``piece``, so
    lengths come mixed and a repeated run packs alike.
    """
    pieces = pieces.drop("sequence_id", "offset")
    where = pieces.columns.index("length")

    def place_all(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 36
        sequences = OpenSequences(capacity, most_open)
        for batch in batches:
            placed = [sequences.place(n) for n in batch.column(where).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + n for n, _ in placed], pa.int64()),
                 pa.array([at for _, at in placed], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"])

    mixed = F.xxhash64("doc_id", "piece")
    # no partition number: adaptive execution sizes the packing tasks by their bytes
    schema = extended(pieces.schema, sequence_id=T.LongType(), offset=T.LongType())
    return pieces.repartition(mixed).sortWithinPartitions(mixed, "doc_id", "piece").mapInArrow(place_all, schema)


def packed_digest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum in place of its ids."""
    pieces = token_pieces(docs, read_vocabulary(tokenizer_dir))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return packed_digest(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
