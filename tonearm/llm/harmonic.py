"""Harmonic packing of tokenised documents into training sequences.

A piece of n tokens belongs to class ``capacity // n``: k pieces of class k always fit into one
sequence. So each class fills its sequences with a fixed number of pieces, no room is searched for,
and every worker packs what it reads on its own, without a shuffle. The room that a full
sequence has left takes the beginning of the next document, the only cut a sequence causes.
What is still open when a worker ends is laid end to end and cut at the sequence length; the
rest of it becomes sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonearm.llm.schemas import as_batches, extended, rows_of
from tonearm.llm.tokens import Vocabulary, read_vocabulary
from tonearm.sources.tables import read_table


@dataclass
class Piece:
    """Tokens ``start`` to ``start + len(ids)`` of a document with ``doc_tokens`` tokens."""

    doc_id: object
    start: int
    ids: array
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The first ``at`` tokens and the others."""
        return (Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens),
                Piece(self.doc_id, self.start + at, self.ids[at:], self.doc_tokens))


@dataclass
class Sequence:
    """Pieces laid end to end."""

    pieces: list[Piece] = field(default_factory=list)
    length: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.length += len(piece.ids)


def _laid_out(pieces: list[Piece], capacity: int) -> Iterator[Sequence]:
    """All pieces end to end in full sequences, then in ones whose lengths are powers of two."""
    left = sum(len(piece.ids) for piece in pieces)
    waiting = pieces[::-1]
    while left:
        room = capacity if left >= capacity else 1 << (left.bit_length() - 1)
        left -= room
        sequence = Sequence()
        while sequence.length < room:
            piece = waiting.pop()
            if len(piece.ids) > room - sequence.length:
                piece, rest = piece.cut(room - sequence.length)
                waiting.append(rest)
            sequence.add(piece)
        yield sequence


def packed(documents: Iterator[Piece], capacity: int) -> Iterator[Sequence]:
    """Closed sequences of at most ``capacity`` tokens that hold each token of the documents once.

    Holds one open sequence a class, and there are fewer than ``2 * sqrt(capacity)`` classes.
    """
    classes: dict[int, Sequence] = {}
    topped_up: Sequence | None = None  # has its number of pieces, but room is left
    for rest in documents:
        while len(rest.ids):
            room = capacity - topped_up.length if topped_up else capacity
            piece, rest = rest.cut(room)
            if topped_up:
                topped_up.add(piece)
                if topped_up.length == capacity:
                    yield topped_up
                    topped_up = None
                continue
            count = capacity // len(piece.ids)
            sequence = classes.setdefault(count, Sequence())
            sequence.add(piece)
            if len(sequence.pieces) == count:
                del classes[count]
                if sequence.length == capacity:
                    yield sequence
                else:
                    topped_up = sequence
    still_open = [*classes.values(), *([topped_up] if topped_up else [])]
    yield from _laid_out([piece for sequence in still_open for piece in sequence.pieces], capacity)


def pack_tokens(docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Sequences of at most ``capacity`` tokens from the documents' token ids, each followed by ``end_id``.

    Returns a row for each piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.
    ``ids`` holds little-endian unsigned 32-bit numbers, ``start`` the number of the document's ids
    before the piece, ``offset`` its place in the sequence. Every sequence is full or as long as a
    power of two. A null text counts as empty and yields the end id alone; repeated rows are packed
    as often as they occur; an empty table gives no rows; other columns are ignored.
    """

    number = T.LongType()
    schema = extended(docs.select("doc_id").schema, start=number, length=number, ids=T.BinaryType(), doc_tokens=number,
                      sequence_id=number, offset=number)

    def pack(batches: Iterator) -> Iterator:
        from pyspark import TaskContext

        encode = vocabulary.encoder()

        def documents() -> Iterator[Piece]:
            for doc_id, text in rows_of(batches):
                ids = array("I", [*encode(text), end_id])
                yield Piece(doc_id, 0, ids, len(ids))

        def placed() -> Iterator[tuple]:
            for number, sequence in enumerate(packed(documents(), capacity), start=TaskContext.get().partitionId() << 36):
                offset = 0
                for piece in sequence.pieces:
                    yield piece.doc_id, piece.start, len(piece.ids), piece.ids.tobytes(), piece.doc_tokens, number, offset
                    offset += len(piece.ids)

        yield from as_batches(placed(), schema)

    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum in place of its ids."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return pack_tokens(docs, read_vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
