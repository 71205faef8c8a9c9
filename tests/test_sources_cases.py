"""Readers and writers: raw lines, tuple text, catalogue lines, label folders, story pages, CSV."""

import os

import pytest
from pyspark.sql import functions as F

from tonearm.operators import stories as S
from tonearm.plans.ingest import parse_encoded_text
from tonearm.sources import listening_text as LT
from tonearm.sources.catalogue_text import parse_catalogue_line
from tonearm.sources.corpus_folders import read_label_folders
from tonearm.sources.stories import decode_pages, explode_hits, read_stories_csv, write_stories_csv
from tonearm.sources.story_table import StoryTable
from tonearm.functions.time import local_time

LINES = [  # made-up delivered lines, with the defects the ingest must handle
    (1, "a.tsv", "﻿u1\tSOA\t3"),
    (2, "a.tsv", "  u2\tSOB\t12\r\n"),
    (3, "a.tsv", "u3,SOC,1"),
    (4, "a.tsv", "u4\tSOD\t1\t9"),
    (5, "a.csv", "u5,SOE,"),
    (6, "a.csv", "u6,SOF,-2"),
    (7, "a.csv", "u7,SOG,2.5"),
    (8, "a.csv", "u8,SOH,99999999999"),
    (9, "a.csv", "u9,SOI,١٢"),
    (10, "a.csv", "   \t "),
    (11, "a.csv", ",SOJ,4"),
    (12, "a.csv", "u12, SOK ,0002147483647"),
    (13, "a.txt", "u13,SOL,1"),
]


def test_line_classification(spark):
    lines = spark.createDataFrame(LINES, "line_no long, source_file string, line string")
    c = {r.line_no: r for r in LT.classify_lines(lines).collect()}
    valid = {n for n, r in c.items() if r.reason is None}
    assert valid == {1, 2, 12}
    assert (c[1].user_id, c[1].song_id, c[1].play_count) == ("u1", "SOA", 3)
    assert c[2].play_count == 12 and c[12].song_id == " SOK " and c[12].play_count == 2147483647
    assert c[10].reason == "blank line" and c[13].reason == "unknown file type"
    with pytest.raises(Exception):
        LT.fail_on_rejects(LT.classify_lines(lines)).collect()


def test_tuple_lines_round_trip(spark):
    # made-up encoded plays, one id with a space and one with a quote
    rows = [(0, "u1", "S1", 5, 7), (3, "u 2", "S'2", 1, 0)]
    enc = spark.createDataFrame(rows, "user_idx int, user_id string, song_id string, play_count int, song_idx int")
    for sep in [",", "\\t"]:
        lines = enc.select(LT.encoded_tuple_line(sep).alias("line"))
        got = sorted(tuple(r) for r in parse_encoded_text(lines).collect())
        assert got == [(0, 7, 1), (3, 0, 0)]
    assert enc.select(LT.encoded_tuple_line().alias("l")).first().l == "((0, 'u1,S1,5'), 7)"
    bad = spark.createDataFrame([("((x, 'a,b,c'), 1)",)], "line string")
    with pytest.raises(Exception):
        parse_encoded_text(bad).collect()
    assert parse_encoded_text(bad, strict=False).count() == 0


def test_song_mapping_lines(spark):
    d = spark.createDataFrame([("SOA", 0), ("SOB ", 1)], "song_id string, song_idx int")
    lines = d.select(LT.song_mapping_line().alias("line"))
    assert lines.first().line == "('SOA', 0)"
    sid, idx = LT.parse_song_mapping(F.col("line"))
    assert sorted(tuple(r) for r in lines.select(sid, idx).collect()) == [("SOA", 0), ("SOB", 1)]


def test_catalogue_line_keeps_quotes_and_commas(spark):
    # made-up catalogue lines with quotes, commas and trailing spaces
    df = spark.createDataFrame([('T1<SEP>S1<SEP>"A" b<SEP>x, "y  ',), ("T2<SEP>S2<SEP><SEP>",)], "value string")
    rows = df.select(*parse_catalogue_line(F.col("value"))).collect()
    assert tuple(rows[0]) == ("T1", "S1", '"A" b', 'x, "y')
    assert tuple(rows[1]) == ("T2", "S2", "", "")


def test_label_folders_keep_whole_files(spark, scratch):
    os.makedirs(f"{scratch}/orbit.talk")
    os.makedirs(f"{scratch}/puck.league")
    texts = {(1, "orbit.talk"): "From: x\n\n  body\n", (2, "puck.league"): "", (3, "puck.league"): "  \t"}
    for (doc, label), text in texts.items():
        with open(f"{scratch}/{label}/{doc}.txt", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    got = {(r.doc_id, r.label): r.text for r in read_label_folders(spark, scratch).collect()}
    assert got == texts


def test_label_folders_are_read_by_every_core(spark, scratch):
    os.makedirs(f"{scratch}/orbit.talk")
    for doc in range(64):
        with open(f"{scratch}/orbit.talk/{doc}.txt", "w", encoding="utf-8") as fh:
            fh.write("words " * 50)
    posts = read_label_folders(spark, scratch)
    assert posts.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert posts.count() == 64


def test_story_pages_skip_failures_and_decode_escapes(spark):
    # made-up stored responses: a good page, a cut-off body, an error page, an empty page
    pages = spark.createDataFrame([
        (1, 1, 0, 200, '{"nbHits": 2000, "hits": [{"title": "caf\\u00e9 \\u2013 x", "objectID": "7", "created_at_i": 5},'
                       ' {"title": "café – y", "objectID": "8", "points": null}]}'),
        (2, 1, 1, 200, '{"nbHits": 2000, "hits": [{"title": "cut'),
        (3, 1, 1, 502, "<html>bad gateway</html>"),
        (4, 1, 1, 200, '{"nbHits": 10, "hits": []}'),
        (5, 1, 1, 429, '{"message": "Too many requests"}'),
    ], "fetch_id long, crawl_id long, page_no int, http_status int, body string")
    decoded = decode_pages(pages)
    assert sorted(r.fetch_id for r in decoded.collect()) == [1, 4]
    hits = explode_hits(decoded, ["fetch_id"]).collect()
    assert [h.title for h in hits] == ["café – x", "café – y"]
    assert hits[1].points is None and hits[1].num_comments is None and hits[0].position == 0


def test_local_time_daylight_saving(spark):
    df = spark.createDataFrame([(1457852399,), (1457852400,), (1478410200,), (1478413800,)], "t long")
    got = [r[0] for r in df.select(local_time(F.col("t"))).collect()]
    assert got == ["2016-03-13 01:59:59", "2016-03-13 03:00:00", "2016-11-06 01:30:00", "2016-11-06 01:30:00"]


def test_cursor_pages_cover_a_shared_second(spark):
    stories = spark.createDataFrame([("10", 100), ("11", 100), ("12", 100), ("9", 99)], "objectID string, created_at_i long")
    first = S.page_before(stories, 101, None, 2).collect()
    last = first[-1]
    second = S.page_before(stories, last.created_at_i, int(last.objectID), 2).collect()
    seen = [r.objectID for r in first + second]
    assert seen == ["12", "11", "10", "9"]


def test_csv_export_quotes_and_round_trips(spark, scratch):
    # made-up export rows with quotes, commas, nulls and padding
    rows = [('a "q", b', None, 1, None, "x", "2016-01-01 00:00:00", "1"), ("  padded ", "u", 2, 3, "y", "t", "2")]
    df = spark.createDataFrame(rows, "title string, url string, points long, num_comments long, author string, created_at string, objectID string")
    path = write_stories_csv(df, f"{scratch}/csv", single_file=True)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.splitlines()[0] == "title,url,points,num_comments,author,created_at,objectID"
    assert '"a ""q"", b"' in text
    assert sorted(map(tuple, read_stories_csv(spark, path).collect()), key=str) == sorted(rows, key=str)


def test_story_table_newest_fetch_wins_in_any_order(spark, scratch):
    # made-up fetches of two stories at different times
    import datetime as dt

    def hits(rows):
        return spark.createDataFrame(rows, "objectID string, title string, url string, points long, num_comments long, "
                                           "author string, created_at_i long, fetched_at timestamp, fetch_id long")
    old = hits([("1", "t", "u", 1, 0, "a", 10, dt.datetime(2018, 1, 1), 1)])
    new = hits([("1", "t", "u", 9, 4, "a", 10, dt.datetime(2018, 1, 2), 2), ("2", "s", None, 3, None, "b", 11, dt.datetime(2018, 1, 2), 2)])
    forward, backward = StoryTable(spark, f"{scratch}/f"), StoryTable(spark, f"{scratch}/b")
    forward.merge(old); forward.merge(new); forward.merge(new)
    backward.merge(new); backward.merge(old)
    a = sorted(map(tuple, forward.read().collect()))
    assert a == sorted(map(tuple, backward.read().collect()))
    assert [r[3] for r in a] == [9, 3]
    compacted = forward.compact_to(f"{scratch}/c")
    assert sorted(map(tuple, compacted.read().collect())) == a
    compacted.merge(old)
    assert sorted(map(tuple, compacted.read().collect())) == a


def test_delimited_plays_reader_strict_and_permissive(spark, scratch):
    path = f"{scratch}/plays.tsv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("u1\tSO1\t3\nu2\tSO2\tmany\nu3\tSO3\t1\n")  # made-up rows, one with a bad count
    with pytest.raises(Exception):
        LT.read_delimited_plays(spark, path, "\t", strict=True).select("user_id", "song_id", "play_count").collect()
    rows = LT.read_delimited_plays(spark, path, "\t", strict=False).collect()
    assert [tuple(r) for r in rows] == [("u1", "SO1", 3), ("u3", "SO3", 1)]


def test_crawl_resume_points_by_hand(spark):
    import datetime as dt

    def at(h):
        return dt.datetime(2018, 1, 2, h)

    # made-up fetch log: crawl 1 retries page 1 and ends on a short page; crawl 2 never succeeds
    rows = [
        (1, 1, 0, at(1), 200, '{"nbHits": 5000, "hits": [{"created_at_i": 50}, {"created_at_i": 40}]}'),
        (2, 1, 1, at(2), 200, '{"nbHits": 3000, "hits": [{"created_at_i": 30}]}'),
        (3, 1, 1, at(3), 200, '{"nbHits": 900, "hits": [{"created_at_i": 20}, {"created_at_i": 25}]}'),
        (4, 1, 2, at(4), 502, "<html>bad gateway</html>"),
        (5, 2, 0, at(5), 429, '{"message": "Too many requests"}'),
        (6, 3, 0, at(6), 200, '{"nbHits": 0, "hits": []}'),
    ]
    pages = spark.createDataFrame(rows, "fetch_id long, crawl_id long, page_no int, fetched_at timestamp, "
                                        "http_status int, body string")
    decoded = decode_pages(pages, ["created_at_i"])
    cursors = S.page_cursors(decoded).join(decoded.select("fetch_id", "fetched_at"), "fetch_id")
    got = {r.crawl_id: tuple(r)[1:] for r in S.resume_points(pages.select("crawl_id"), cursors).collect()}
    assert got[1] == (4, 3, 1, 20, True)
    assert got[2] == (1, 0, None, None, False)
    assert got[3] == (1, 1, 0, None, True)


def test_cursor_paging_visits_every_story_once(spark, sf_small):
    from tonearm.plans.stories import _hits

    stories = S.distinct_stories(_hits(spark, sf_small, ["objectID", "created_at_i"], keep=())).cache()
    expected = stories.where("created_at_i IS NOT NULL").count()
    seen, cursor_time, cursor_id = [], 2 ** 40, None
    while True:
        page = S.page_before(stories, cursor_time, cursor_id, 37).collect()
        if not page:
            break
        seen += [r.objectID for r in page]
        cursor_time, cursor_id = page[-1].created_at_i, int(page[-1].objectID)
    assert len(seen) == len(set(seen)) == expected


def test_story_export_round_trips_through_csv(spark, sf_small, scratch):
    from tonearm.plans.stories import backfill_story_feed

    rows = backfill_story_feed(spark, sf_small, out_path=f"{scratch}/feed")
    back = read_stories_csv(spark, f"{scratch}/feed")
    assert back.count() == rows.count()
    assert back.exceptAll(rows).count() == 0


def test_only_whole_json_pages_are_usable(spark):
    from tonearm.sources.stories import decode_pages

    # made-up responses
    good = '{"nbHits": 1, "hits": [{"title": "a"}]}'
    bodies = [good, f" {good}\n", good + " upstream reset", good.replace('"', "'"), good[:-3], good + "," + good, "", None, "[]", "{}"]
    pages = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "fetch_id int, http_status int, body string")
    assert sorted(r.fetch_id for r in decode_pages(pages).collect()) == [0, 1]


def test_counts_that_end_in_odd_line_ends_are_rejected(spark, tmp_path):
    from tonearm.plans.ingest import ingest_triplet_lines
    from tonearm.sources.listening_text import classify_lines

    schema = "line_no long, source_file string, line string"
    # made-up lines
    lines = [(i, "a.tsv", f"u\ts\t{count}") for i, count in enumerate(["7", "7\u0085", "7\u2028", "7\u2029"])]
    found = classify_lines(spark.createDataFrame(lines, schema)).orderBy("line_no").collect()
    assert [r.play_count for r in found] == [7, None, None, None]
    assert [r.reason for r in found] == [None] + ["count not ascii digits"] * 3
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/triplet_lines.parquet")
    assert ingest_triplet_lines(spark, str(tmp_path)).collect() == []


def test_a_damaged_story_table_raises_and_a_missing_one_is_empty(spark, tmp_path):
    from tonearm.sources.story_table import StoryTable

    assert StoryTable(spark, f"{tmp_path}/none").read().count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        StoryTable(spark, f"{tmp_path}/bad").read().count()


def test_rows_left_out_by_permissive_reading_are_told_with_a_reason(spark, scratch):
    # made-up lines: two good ones, one short of a field, one with a word for a count
    lines = ["u1|SO1|3", "u2|SO2", "u3|SO3|many", "u4|SO4|0"]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/plays")
    kept = LT.read_delimited_plays(spark, f"{scratch}/plays", sep="|", strict=False)
    rejected = LT.rejected_plays(spark, f"{scratch}/plays", sep="|").collect()
    assert sorted(r.user_id for r in kept.collect()) == ["u1", "u4"]
    assert sorted((r.line, r.reason) for r in rejected) == [
        ("u2|SO2", "wrong number of fields"), ("u3|SO3|many", "count not a number in range")]
    assert all(r.source_file.startswith("file:") for r in rejected)


def test_parts_are_written_once_and_whole(spark, scratch):
    from tonearm.sources.tables import write_once

    write_once(spark.range(5), f"{scratch}/table/part=a")
    write_once(spark.range(9), f"{scratch}/table/part=a")
    broken = spark.range(20).selectExpr("if(id = 19, raise_error('lost'), id) AS id")
    with pytest.raises(Exception, match="lost"):
        write_once(broken, f"{scratch}/table/part=b")
    write_once(spark.range(3), f"{scratch}/table/part=b")
    assert spark.read.parquet(f"{scratch}/table").groupBy("part").count().orderBy("part").collect() == [("a", 5), ("b", 3)]
