import os
import random
from array import array
from collections import defaultdict

import numpy as np
import pytest

from tonearm.llm.harmonic import Piece, pack_tokens, packed
from tonearm.llm.tokens import read_vocabulary

DOCS = "doc_id long, text string, sequence_id string, ids string"


def documents(lengths):
    return [Piece(i, 0, array("I", range(i, i + n)), n) for i, n in enumerate(lengths)]


@pytest.mark.parametrize("lengths", [[], [1], [64], [65], [700], [3] * 5, [22] * 90,
                                     [random.Random(8).randint(1, 200) for _ in range(500)]])
def test_every_token_lies_in_one_sequence_without_padding(lengths):
    sequences = list(packed(iter(documents(lengths)), 64))
    found = defaultdict(dict)
    for sequence in sequences:
        assert sequence.length == sum(len(piece.ids) for piece in sequence.pieces) <= 64
        assert sequence.length & (sequence.length - 1) == 0  # 64 is a power of two as well
        for piece in sequence.pieces:
            assert piece.start not in found[piece.doc_id] and len(piece.ids)
            found[piece.doc_id][piece.start] = piece.ids.tolist()
    for i, n in enumerate(lengths):
        assert sum((found[i][at] for at in sorted(found[i])), []) == list(range(i, i + n))
    assert sum(len(s.pieces) for s in sequences) <= len(lengths) + len(sequences) + sum(lengths) // 64


def test_a_class_fills_its_sequences_with_a_fixed_number_of_pieces():
    sequences = list(packed(iter(documents([30, 30, 20, 31, 20, 20, 31, 9])), 64))
    assert [[len(p.ids) for p in s.pieces] for s in sequences[:2]] == [[30, 30, 4], [31, 31, 2]]


def test_packed_rows_hold_the_tokenizers_ids(frame):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    texts = [None, "", " ", "same", "same", "<|endoftext|> a", " " * 50_000, *("the cat  sat " * rng.randint(0, 900) for _ in range(60))]
    rows = pack_tokens(frame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS), read_vocabulary()).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert row.start == len(ids[row.doc_id]) and len(row.ids) == 4 * row.length
        ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        sequences[row.sequence_id].append((row.offset, row.length))
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert ids == expected and all(row.doc_tokens == len(expected[row.doc_id]) for row in rows)
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] in {2 ** n for n in range(12)}


def test_repeated_rows_null_ids_and_an_empty_table(spark, frame):
    rows = pack_tokens(frame([(1, "a b", None, ""), (1, "a b", None, ""), (None, "c", None, "")], DOCS), read_vocabulary()).collect()
    assert sum(r.length for r in rows if r.doc_id == 1) == 6 and sum(r.length for r in rows if r.doc_id is None) == 2
    assert pack_tokens(spark.createDataFrame([], DOCS), read_vocabulary()).count() == 0
