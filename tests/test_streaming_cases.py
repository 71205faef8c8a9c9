"""Streaming jobs survive a stop: a second run over new files loses and repeats nothing."""

import datetime as dt
import json
from collections import defaultdict

from tonearm.sources import listening_text as LT
from tonearm.streaming import feed
from tonearm.streaming import jobs as J


def _write_lines(spark, rows, path):
    spark.createDataFrame(rows, J.LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def test_line_validation_resumes_without_loss_or_repeats(spark, scratch):
    # made-up deliveries arriving as four files, two before a stop and two after it
    batches = [
        [(i, "x.csv", f"user{i},SO{i % 7},{i % 13}") for i in range(0, 50)],
        [(i, "y.tsv", f"user{i}\tSO{i % 5}\t{i}") for i in range(50, 90)] + [(90, "y.tsv", "broken")],
        [(i, "x.csv", f"user{i},SO1,{i}") for i in range(91, 120)] + [(120, "x.csv", "")],
        [(i, "z.tsv", f"user{i}\tSO2\t7") for i in range(121, 140)],
    ]
    source, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    counts_out, counts_ckpt = f"{scratch}/counts", f"{scratch}/counts_ckpt"
    for i, rows in enumerate(batches[:2]):
        _write_lines(spark, rows, f"{source}/part{i}")
    J.validate_line_stream(spark, f"{source}/*", out, ckpt)
    J.count_line_stream(spark, f"{source}/*", counts_out, counts_ckpt)
    first = J.read_validated(spark, out).count()
    for i, rows in enumerate(batches[2:], start=2):
        _write_lines(spark, rows, f"{source}/part{i}")
    J.validate_line_stream(spark, f"{source}/*", out, ckpt)
    J.count_line_stream(spark, f"{source}/*", counts_out, counts_ckpt)
    everything = spark.createDataFrame([r for b in batches for r in b], J.LINE_SCHEMA)
    expected = LT.valid_lines(LT.classify_lines(everything))
    got = J.read_validated(spark, out)
    assert first < got.count() == expected.count()
    assert got.groupBy("line_no").count().where("count > 1").count() == 0
    assert got.exceptAll(expected).count() == 0
    rejected = J.read_validated(spark, out, "rejected")
    assert sorted(r.line_no for r in rejected.collect()) == [90, 120]
    counts = {r.source_file: tuple(r)[1:] for r in J.read_counts(spark, counts_out).collect()}
    assert counts["x.csv"][0] == 80 and counts["y.tsv"][0] == 41 and counts["z.tsv"] == (19, 19, 19, 0)


def test_story_upsert_stream_resumes(spark, scratch):
    import datetime as dt

    # made-up responses for one story fetched three times
    def page(fetch_id, points, when):
        body = '{"nbHits": 5, "hits": [{"objectID": "1", "title": "t", "points": %d, "created_at_i": 3}]}' % points
        return (fetch_id, 1, 0, 0, when, 200, body)

    source, table, ckpt = f"{scratch}/pages", f"{scratch}/table", f"{scratch}/ckpt"
    spark.createDataFrame([page(1, 5, dt.datetime(2018, 1, 2))], J.PAGE_SCHEMA).write.parquet(f"{source}/a")
    J.story_upsert_stream(spark, f"{source}/*", table, ckpt)
    spark.createDataFrame([page(2, 1, dt.datetime(2018, 1, 1)), page(3, 8, dt.datetime(2018, 1, 3))],
                          J.PAGE_SCHEMA).write.parquet(f"{source}/b")
    J.story_upsert_stream(spark, f"{source}/*", table, ckpt)
    J.story_upsert_stream(spark, f"{source}/*", table, ckpt)
    from tonearm.sources.story_table import StoryTable

    rows = StoryTable(spark, table).read().collect()
    assert len(rows) == 1 and rows[0].points == 8 and rows[0].fetch_id == 3


def _fetch(fetch_id, cursor, minutes, stories=None):
    """A made-up fetch; without stories it failed."""
    hits = [{"objectID": i, "created_at_i": at, "title": f"{i}, {at}"} for i, at in stories or []]
    when = dt.datetime(2018, 1, 1) + dt.timedelta(minutes=minutes)
    return (fetch_id, 1, 0, cursor, when, 502 if stories is None else 200, json.dumps({"nbHits": len(hits), "hits": hits}))


def test_story_streams_count_late_and_repeated_stories_across_a_stop(spark, scratch):
    late = [("a", 3599), ("b", 7200), ("b", 7200), (None, 5), ("c", None)]
    files = [[_fetch(1, 9000, 0, [("x", 9000), ("y", 10799)])], [_fetch(2, 8000, 5, late), _fetch(3, 7000, 6, [])],
             [_fetch(4, 6000, 7, [("a", 3599), ("d", 0), ("x", 9000), ("x", 3600)])]]
    source = f"{scratch}/in"
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, J.PAGE_SCHEMA).write.parquet(f"{source}/{i}")
        if i != 1:  # two files arrive before the second run
            feed.story_hour_stream(spark, f"{source}/*", f"{scratch}/hours", f"{scratch}/hours-state", max_files_per_trigger=1)
            J.story_hit_stream(spark, f"{source}/*", f"{scratch}/hits", f"{scratch}/hits-state", max_files_per_trigger=1)
    counted = defaultdict(set)
    for story, at in [("x", 9000), ("y", 10799), ("a", 3599), ("b", 7200), ("d", 0), ("x", 3600)]:
        counted[at // 3600].add(story)
    found = feed.read_story_hours(spark, f"{scratch}/hours").selectExpr("unix_seconds(hour) div 3600", "n_stories").collect()
    assert [tuple(r) for r in found] == [(hour, len(counted[hour])) for hour in sorted(counted, reverse=True)]
    assert spark.read.parquet(f"{scratch}/hits").count() == 2 + 5 + 4


def test_repairs_match_in_any_order_and_across_a_stop(spark, scratch):
    day = 24 * 60
    fetches = [_fetch(1, 100, 0), _fetch(2, 100, 5), _fetch(3, 100, 5, [("a", 1)]), _fetch(4, 100, 9, [("a", 1)]), _fetch(5, 100, 9, []),
               _fetch(6, 200, 0), _fetch(7, 200, day, []), _fetch(8, 300, 0), _fetch(9, 300, day + 1, []), _fetch(10, 400, 3)]
    expected = {1: 3, 2: 4, 6: 7, 8: None, 10: None}
    for name, order in {"in order": fetches, "backwards": fetches[::-1]}.items():
        source, out, state = (f"{scratch}/{name}/{part}" for part in ("in", "out", "state"))
        for i in range(0, len(order), 3):
            spark.createDataFrame(order[i:i + 3], J.PAGE_SCHEMA).write.parquet(f"{source}/{i}")
            feed.fetch_repair_stream(spark, f"{source}/*", out, state)
        feed.fetch_repair_stream(spark, f"{source}/*", out, state)
        assert {r.fetch_id: r.repaired_by for r in feed.read_fetch_repairs(spark, out).collect()} == expected, name
