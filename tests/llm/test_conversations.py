"""The turns in these tests are made up."""

import hashlib
import itertools
import random

import pytest

from tonearm.llm import audits
from tonearm.llm.conversations import apply_audits, audit_turns, repair_report

TURNS = "conv_id long, turn int, role string, text string, audit string"


def all_edits(turns, most_inserted):
    """Every sequence of edits with its cost and the initials of the roles it leaves."""
    def go(i, inserted):
        if i == len(turns):
            yield 0, "", ""
        if inserted < most_inserted:
            for role in "ua":
                for cost, letters, left in go(i, inserted + 1):
                    yield cost + 5, "I" + letters, role + left
        if i < len(turns):
            role, must_go, truncated = turns[i]
            for cost, letters, left in go(i + 1, inserted):
                yield cost + 2, "D" + letters, left
                if not must_go:
                    yield cost + 5 * truncated, "K" + letters, role + left
                    for other in "ua":
                        yield cost + 1 + 5 * truncated, "R" + letters, other + left
    return go(0, 0)


def well_formed(roles):
    pairs = roles.removeprefix("s")
    return not roles or pairs and pairs == "ua" * (len(pairs) // 2)


@pytest.mark.parametrize("collide", [False, True])
def test_the_audit_is_the_cheapest_and_first_of_all_edits(monkeypatch, collide):
    if collide:
        monkeypatch.setattr(audits, "HASH_SIZE", 3)
    rng = random.Random(4)
    for _ in range(150):
        turns = [(rng.choice("suaux"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randint(0, 4))]
        audit = audits.Audit()
        for turn in turns:
            audit.add(*turn)
        expected = min((cost, letters) for cost, letters, left in all_edits(turns, 2) if well_formed(left))
        assert audit.result() == expected, turns


def test_long_histories_compare_by_their_first_difference():
    one = other = audits.Edit()
    letters = ["".join(random.Random(seed).choices("KR", k=500)) for seed in (1, 1)]
    letters[1] = letters[1][:333] + ("K" if letters[1][333] == "R" else "R") + letters[1][334:]
    for a, b in zip(*letters, strict=True):
        one, other = audits.Edit(one, a), audits.Edit(other, b)
    assert audits.sorts_before(one, other) == (letters[0] < letters[1]) != audits.sorts_before(other, one)
    assert one.letters() == letters[0] and audits.sorts_before(one.at_depth(100), one)


def test_repaired_turns_and_report(spark, frame):
    turns = [
        (1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hello?", ""), (1, 2, "assistant", "Yes.", ""),
        (2, 0, "user", "One.", None), (2, 0, "user", "One.", None), (2, 4, "assistant", " \t", None), (2, 5, "tool", "Two. ", None),
        (3, 1, "user", None, "x"), (3, None, None, "", "x"),
        (4, 0, "user", "Breaks off", ""), (4, 1, "assistant", "Fine!\n", ""),
        (None, 0, "user", "No id.", ""), (None, 1, "assistant", "None.", ""),
    ]
    rows = frame(turns, TURNS)
    found = {r.conv_id: r for r in repair_report(rows, rows.union(frame([(9, 0, "", "", "")], TURNS))).collect()}

    def summary(conv_id):
        row = found[conv_id]
        return row.gaps, row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit

    def checksum(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert summary(1) == (0, 0, 0, 0, 0, 0, "KKK")
    assert summary(2) == (3, 1, 1, 0, 2, 5, "KDDR")
    assert found[2].repaired_sha256 == checksum("user:One.", "assistant:Two. ")
    assert summary(3) == (0, 2, 0, 0, 1, 4, "DD") and found[3].repaired_sha256 == checksum("")
    assert summary(4) == (0, 0, 0, 1, 0, 4, "DD")
    assert summary(None) == (0, 0, 0, 0, 0, 0, "KK")
    assert summary(9) == (0, 0, 0, 0, 0, 0, "") and found[9].repaired_sha256 == checksum("")
    repaired = apply_audits(rows, audit_turns(rows)).where("conv_id = 2").collect()
    assert [tuple(r) for r in repaired] == [(2, 0, "K", "user", "One."), (2, 1, "R", "assistant", "Two. ")]
    assert repair_report(spark.createDataFrame([], TURNS), spark.createDataFrame([], TURNS)).count() == 0


def test_a_long_conversation_is_read_as_a_stream(frame):
    roles = itertools.cycle(["user", "assistant"])
    rows = frame([(7, i, role, f"{i} {'word ' * 20}.", "") for i, role in zip(range(20_000), roles, strict=False)], TURNS)
    row = repair_report(rows, rows).first()
    assert row.cost == 0 and row.audit == "K" * 20_000
