import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tonearm.llm.packing import OpenSequences, pack, packed_digest, token_pieces
from tonearm.llm.tokens import read_vocabulary

DOCS = "doc_id long, text string, offset string"


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def expected_ids(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


ODD = [None, "", " ", "a  b\t\n c ", "it's  we'll  x", "<|endoftext|>", "Ünï " * 40, "123 4  5",
       "word " * 300, "a<|endoftext|>  b\n<|endoftext|>", " " * 5_000_000 + "x", "\n" * 20_000, "y" * 300_000, "\x1c \x85x", "same", "same"]


def test_pieces_hold_the_tokenizers_ids(frame, vocabulary):
    pieces = token_pieces(frame([(i, t, "x") for i, t in enumerate(ODD)], DOCS), vocabulary, length=64).collect()
    got = defaultdict(list)
    for row in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == len(got[row.doc_id]) and row.length == len(ids) <= 64
        assert row.piece == 0 or row.length == 64
        got[row.doc_id] += ids
    assert [got[i] for i in range(len(ODD))] == [expected_ids(t) for t in ODD]


def test_sequences_have_no_gaps_and_little_room(frame):
    rng = random.Random(5)
    docs = [(i, "the cat sat " * rng.randint(0, 700), None) for i in range(300)]
    rows = packed_digest(frame(docs, DOCS)).collect()
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    least = -(-sum(r.length for r in rows) // 1024)
    assert len(sequences) <= 1.1 * least + 8
    first = next(r for r in rows if r.doc_id == 0 and r.piece == 0)
    assert first.ids_crc32 == zlib.crc32(np.array(expected_ids(docs[0][1])[:first.length], "<u4").tobytes())


def test_repeated_rows_and_an_empty_table(spark, frame):
    rows = packed_digest(frame([(1, "a b", None), (1, "a b", None), (None, "c", None)], DOCS)).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 2), (1, 3), (1, 3)]
    assert packed_digest(spark.createDataFrame([], DOCS)).count() == 0


def test_a_piece_goes_where_it_leaves_the_least_room_and_the_fullest_closes():
    sequences = OpenSequences(10, most_open=2)
    assert sequences.place(6) == (0, 0)
    assert sequences.place(7) == (1, 0)
    assert sequences.place(3) == (1, 7)  # exactly fills the fuller one
    assert sequences.place(8) == (2, 0)
    assert sequences.place(9) == (3, 0)  # the limit is reached: the sequence with 8 closes
    assert sequences.place(2) == (0, 6)


def test_packing_replaces_columns_of_the_same_name(frame):
    rows = pack(frame([(1, 0, 4, "x")], "doc_id long, piece int, length long, offset string"), capacity=8).collect()
    assert [(r.offset, r.length) for r in rows] == [(0, 4)]
