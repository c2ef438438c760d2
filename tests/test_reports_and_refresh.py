"""Trends, readings, spellings, the refresh by date and named tables. All posts are made up for these tests."""

import unicodedata
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fixture_lexicon import fixture_lexicon
from morphspark.plans import analytics as A
from morphspark.plans.job import POSTS_COLUMNS, TokenizeJob, check_options, run_tokenize_job
from morphspark.plans.refresh import refresh_dates
from morphspark.sources import tables
from morphspark.sources.tables import Table, read
from morphspark.streaming.jobs import read_appended, tokenize_stream

NOUN, VERB, SYMBOL = "名詞,一般,*,*", "動詞,自立,*,*", "記号,一般,*,*"


def at(day, hour=23):
    return datetime(2026, 1, 1, hour, 30, tzinfo=timezone.utc) + timedelta(days=day)


def test_daily_rising_terms(spark):
    rows = [(at(d), w, NOUN, None) for d, words in {0: "aab", 1: "abbb", 5: "ac", 8: "aabbbcd", 9: "é", 20: "ab"}.items()
            for w in words]
    rows += [(at(8), f"w{i:02}", NOUN, "same" if i % 2 else f"w{i:02}") for i in range(12)]
    rows += [(at(8), "run", VERB, None)] * 5
    counts = Counter((t.date(), base or w) for t, w, pos, base in rows if pos == NOUN)
    expected = []
    for day in {d for d, _ in counts}:
        ranked = []
        for (d, lemma), n in counts.items():
            if d == day:
                week = sum(counts.get((day - timedelta(days=k), lemma), 0) for k in range(1, 8))
                ranked.append((-7 * n / (week + 7), lemma, n, week))
        expected += [(day, i + 1, lemma, n, week, -g) for i, (g, lemma, n, week) in enumerate(sorted(ranked)[:10])]
    tokens = spark.createDataFrame(rows, "posted_at timestamp, surface_form string, part_of_speech string, base_form string")
    assert sorted(map(tuple, A.daily_rising_terms(tokens).collect())) == sorted(expected)


def test_spelling_variants(spark):
    composed, decomposed = "が", unicodedata.normalize("NFD", "が")
    words = ["ABC", "abc", "ＡＢＣ", "ａｂｃ", composed, decomposed, decomposed, "ガ", "ｶﾞ", "か", "É", "é", "x"]
    tokens = spark.createDataFrame([(w, NOUN) for w in words] + [("！", SYMBOL), ("!", SYMBOL)],
                                   "surface_form string, part_of_speech string")
    found = {(r.normal_form, r.surface_form): r.occurrences for r in A.spelling_variants(tokens).collect()}
    assert found == {("abc", "ABC"): 1, ("abc", "abc"): 1, ("abc", "ＡＢＣ"): 1, ("abc", "ａｂｃ"): 1,
                     ("が", composed): 1, ("が", decomposed): 2, ("ガ", "ガ"): 1, ("ガ", "ｶﾞ"): 1}


# ---- destinations ------------------------------------------------------------------

POST_SCHEMA = "post_id long, revision long, channel string, posted_at timestamp, ingested int, body string"
ROWS = [(1, 1, "a", at(0), 0, "猫。"), (2, 1, "a", at(0, 0), 0, None), (3, 1, None, at(1), 0, "寿司"), (3, 1, None, at(1), 0, "寿司"),
        (4, 1, "b", at(2), 0, "名前"), (5, 1, "b", at(3), 0, None)]
LATE = [(3, 2, None, at(1, 0), 1, "猫は"), (6, 1, "c", at(5), 1, ""), (4, 1, "b", at(2), 1, None)]


def files(folder):
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in folder.rglob("*.parquet") if "_replaced_" not in str(p)}


def contents(frame):
    return sorted(map(str, frame.collect()))


def test_refresh_rewrites_touched_dates_only(spark, tmp_path, monkeypatch):
    lexicon = fixture_lexicon(spark).compile()
    options = check_options(TokenizeJob(Table(path="-"), Table(path="-"), "body", POSTS_COLUMNS))
    refresh = lambda rows, place, arrived: refresh_dates(
        spark, spark.createDataFrame(rows, POST_SCHEMA), arrived, options, "body", lexicon, Table(path=str(place)))
    place, whole = tmp_path / "tokens", tmp_path / "whole"
    assert refresh(ROWS, place, F.lit(True)).null_text_rows == 2
    before, rows_before = files(place), contents(spark.read.parquet(str(place)))

    rename, calls = tables._rename, []

    def broken(session, what, old, new):
        calls.append(new)
        if len(calls) == 3:
            raise OSError("made up for the test")
        rename(session, what, old, new)

    monkeypatch.setattr(tables, "_rename", broken)
    with pytest.raises(OSError):
        refresh(ROWS + LATE, place, F.col("ingested") == 1)
    monkeypatch.undo()
    assert files(place) == before and contents(spark.read.parquet(str(place))) == rows_before

    result = refresh(ROWS + LATE, place, F.col("ingested") == 1)
    assert result.dates == [date(2026, 1, 2), date(2026, 1, 3), date(2026, 1, 6)]
    assert (result.rows_written, result.null_text_rows) == (5, 1)
    untouched = "posted_date=2026-01-01"
    assert {k: v for k, v in files(place).items() if untouched in k} == {k: v for k, v in before.items() if untouched in k}
    refresh(ROWS + LATE, whole, F.lit(True))
    expected = contents(spark.read.parquet(str(whole)))
    assert contents(spark.read.parquet(str(place))) == expected
    refresh(ROWS + LATE, place, F.col("ingested") == 1)
    assert contents(spark.read.parquet(str(place))) == expected


def test_named_tables_of_two_databases(spark, tmp_path, monkeypatch):
    lexicon = fixture_lexicon(spark).compile()
    for database in ("test_in", "test_out"):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path / database}'")
    try:
        spark.createDataFrame(ROWS, POST_SCHEMA).write.saveAsTable("test_in.posts")
        spark.range(4).write.saveAsTable("test_out.tokens")
        job = TokenizeJob(Table(name="test_in.posts"), Table(name="test_out.tokens"), "body", "post_id:integer, posted_at:timestamp")
        rename = tables._rename

        def broken(session, what, old, new):
            if new == "test_out.tokens" and "_new_" in old:
                raise OSError("made up for the test")
            rename(session, what, old, new)

        monkeypatch.setattr(tables, "_rename", broken)
        with pytest.raises(OSError):
            run_tokenize_job(spark, job, lexicon, str(tmp_path / "staging"))
        monkeypatch.undo()
        assert [r.id for r in read(spark, job.destination).orderBy("id").collect()] == [0, 1, 2, 3]
        for _ in range(2):
            result = run_tokenize_job(spark, job, lexicon, str(tmp_path / "staging"))
            assert (result.rows_written, result.null_text_rows) == (4, 2)
            assert read(spark, job.destination).columns == ["post_id", "posted_at", "token"]
            assert read(spark, job.destination).count() == 4
        assert spark.read.table("test_in.posts").count() == len(ROWS)
    finally:
        for database in ("test_in", "test_out"):
            spark.sql(f"DROP DATABASE {database} CASCADE")


def test_streams_report_dropped_rows(spark, tmp_path):
    lexicon = fixture_lexicon(spark).compile()
    options = check_options(TokenizeJob(Table(path="-"), Table(path="-"), "body", "post_id:integer"))
    found = {}
    for rows in (ROWS, LATE):
        spark.createDataFrame(rows, POST_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(POST_SCHEMA).parquet(str(tmp_path / "in"))
        tokenize_stream(stream, options, "body", lexicon, str(tmp_path / "out"), str(tmp_path / "state"),
                        report=lambda batch, result: found.update({batch: result})).awaitTermination()
    assert [(found[b].rows_written, found[b].null_text_rows) for b in sorted(found)] == [(4, 2), (2, 1)]
    assert read_appended(spark, str(tmp_path / "out")).count() == 6
