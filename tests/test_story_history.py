"""As-of, window and overlap steps against plain Python, with ties and gaps."""

import datetime as dt
import random

from tonearm.operators.story_history import overlapping, previous_snapshots, record_before


def test_previous_snapshots_skip_equal_times_and_take_the_greatest_tie(spark):
    start = dt.datetime(2020, 1, 1)
    rng = random.Random(2)
    rows = [("ab"[rng.randrange(2)], start + dt.timedelta(microseconds=rng.choice([0, 1, 1, 5, 10 ** 9])), i, rng.choice([None, 1, 5]))
            for i in range(40)]
    found = previous_snapshots(spark.createDataFrame(rows, "key string, at timestamp, id long, points long"), "key", "at", "id", ["points"])
    for row in found.collect():
        earlier = [(at, i, points) for key, at, i, points in rows if key == row.key and at < row.at]
        expected = max(earlier, key=lambda r: r[:2]) if earlier else None
        assert (tuple(row.previous) if row.previous else None) == expected


def test_record_before_matches_every_pair(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["x", "y", None]), rng.choice([None, *range(0, 60)]), rng.choice([None, 2, 7])) for i in range(120)]
    found = record_before(spark.createDataFrame(rows, "id int, who string, at long, points int"), "who", "at", "points", seconds=10)
    assert found.count() == len(rows)
    for row in found.collect():
        before = [points for _, who, at, points in rows
                  if None not in (who, at, row.who, row.at) and who == row.who and row.at - 10 <= at < row.at]
        valued = [points for points in before if points is not None]
        assert (row.n_before, row.n_valued, row.sum_before) == (len(before), len(valued), sum(valued)), row


def test_overlapping_reports_each_pair_once(spark):
    rng = random.Random(9)
    rows = [(i, rng.randrange(3), at, at + rng.choice([0, 3, 3, 400]), i * 10) for i, at in enumerate(rng.choices(range(-50, 50), k=40))]
    rows += [(90, 1, None, None, 0), (91, 1, 5000, 5000, 1), (92, 2, 5000, 5003, 2)]
    spans = spark.createDataFrame(rows, "id int, crawl int, first long, last long, note int")
    expected = {(a[0], b[0], max(a[2], b[2]), min(a[3], b[3]), a[4], b[4]) for a in rows for b in rows
                if a[0] < b[0] and a[1] != b[1] and None not in (a[2], b[2]) and max(a[2], b[2]) <= min(a[3], b[3])}
    found = [tuple(r) for r in overlapping(spans, "id", "crawl", "first", "last", "note").collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert overlapping(spans.where("id = 90"), "id", "crawl", "first", "last", "note").count() == 0
