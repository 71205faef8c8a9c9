import random

from tonearm.llm.line_runs import without_repeated_lines

DOCS = "doc_id long, text string, removed_lines string"


def by_brute_force(docs, least_words):
    """Looks at every stretch of lines in corpus order and measures each one alone."""
    texts = {d: t.split("\n") for d, t in docs if t is not None}
    gone = {d: set() for d in texts}
    for span in range(1, max(map(len, texts.values())) + 1):
        seen = set()
        for d in sorted(texts):
            for at in range(len(texts[d]) - span + 1):
                run = tuple(texts[d][at:at + span])
                if run in seen and len(" ".join(run).split()) >= least_words:
                    gone[d].update(range(at, at + span))
                seen.add(run)
    return {d: ("\n".join(x for i, x in enumerate(lines) if i not in gone[d]), len(gone[d])) for d, lines in texts.items()}


def test_later_copies_of_runs_go(frame):
    rng = random.Random(7)
    lines = [" ".join(rng.choices("abcdefgh", k=rng.randint(0, 6))) for _ in range(30)]
    passage = rng.choices(lines, k=13)
    docs = []
    for i in range(60):
        own = [f"{i} {rng.random()}" for _ in range(5)] + rng.choices(lines, k=6)
        rng.shuffle(own)
        docs.append((i, "\n".join(own[:4] + (passage[i % 3:] if i % 4 == 0 else []) + own[4:])))
    docs += [(100, docs[8][1]), (101, "again and again\n" * 40), (102, ""), (103, "one line of more than ten words that comes back later on"),
             (104, "one line of more than ten words that comes back later on"), (105, None)]
    rows = without_repeated_lines(frame([(*d, "x") for d in docs], DOCS), least_words=10).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.text, r.removed_lines) for r in rows} == by_brute_force(docs, 10) | {105: (None, 0)}


def test_a_repeated_passage_goes_to_its_last_short_line(frame):
    passage = "one two three four five six seven eight nine ten eleven\nand so\non\n"
    docs = [(1, passage + "first", ""), (2, "on\n" + passage + "second", "")]
    rows = without_repeated_lines(frame(docs, DOCS)).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in rows} == {1: (passage + "first", 0), 2: ("on\nsecond", 3)}


def test_copies_that_meet_are_no_longer_copy(frame):
    a, b, c = ("first line of four", "second line of four", "third line of four")
    docs = [(1, f"{a}\n{b}", ""), (2, f"{b}\n{c}", ""), (3, f"{a}\n{b}\n{c}", ""), (4, f"x\n{a}\n{b}\n{c}", "")]
    rows = without_repeated_lines(frame(docs, DOCS)).collect()
    assert {r.doc_id: r.removed_lines for r in rows} == {1: 0, 2: 0, 3: 0, 4: 3}


def test_repeated_rows_and_missing_ids(frame):
    line = "a b c d e f g h i j k\n"
    docs = [(1, line + "other", ""), (1, line + "other", ""), (None, line + "first", None)]
    rows = without_repeated_lines(frame(docs, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, line + "first"), (1, "other"), (1, "other")]


def test_an_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], DOCS)).collect() == []
