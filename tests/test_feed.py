"""JSON line feeds with damaged lines. All posts and all damage are made up for these tests."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from fixture_lexicon import fixture_lexicon
from morphspark.plans import feed
from morphspark.plans.feed import read_feed, run_feed_job
from morphspark.plans.job import JobOptionError, TokenizeJob
from morphspark.sources.tables import Table, read

DECLARED = [("post_id", "bigint"), ("score", "double"), ("posted_at", "timestamp"), ("open", "boolean"), ("raw", "binary")]
SOUND = ['{"post_id":1,"score":1.5,"posted_at":"2026-01-02T03:04:05.000006Z","open":true,"raw":"YWI=","body":"猫"}',
         '{"post_id":2,"score":3,"body":null}', '{}', ' {"post_id":null,"body":"}],[{"} ', '{"other":{"a":[1]},"body":"a\\nb"}']
DAMAGED = ['', ' ', 'null', '3', '[]', '[{"post_id":1}]', '{"post_id":1', '{"post_id":1,"bo', '{"post_id":1} x', '{"post_id":1}{}',
           '{"post_id":1},{"post_id":2}', '{"post_id":1}],[{"post_id":2}', '{"post_id":"unknown"}', '{"post_id":"7"}',
           '{"post_id":1.5}', '{"post_id":99999999999999999999}', '{"score":"high"}', '{"posted_at":"soon"}', '{"posted_at":5}',
           '{"open":1}', '{"raw":"*"}', '{"post_id":{}}']


def test_lines_are_sound_or_damaged_as_a_whole(spark):
    lines = spark.createDataFrame([(x,) for x in SOUND + DAMAGED], "value string")
    found = {r.line: r for r in read_feed(lines, DECLARED, "body").collect()}
    assert [x for x in found if found[x].reason is None] == SOUND
    first = found[SOUND[0]].post
    assert (first.post_id, first.score, first.open, bytes(first.raw), first.body) == (1, 1.5, True, b"ab", "猫")
    assert first.posted_at == datetime.datetime(2026, 1, 2, 3, 4, 5, 6)
    assert [found[x].post.body for x in SOUND[1:]] == [None, None, "}],[{", "a\nb"]
    assert found['{"post_id":"unknown"}'].reason == "post_id is not of type bigint"


def test_damaged_lines_are_set_aside_and_counted(spark, tmp_path):
    sound = [json.dumps({"post_id": i, "body": b}, ensure_ascii=False)
             for i, b in enumerate(["猫は", None, "", "猫は", "寿司。"])]
    spark.createDataFrame([(x,) for x in sound + sound[:1] + DAMAGED[6:8] * 2], "value string").write.text(f"{tmp_path}/feed")
    dest, aside = Table(path=f"{tmp_path}/tokens"), Table(path=f"{tmp_path}/damaged")
    job = TokenizeJob(source=Table(path=f"{tmp_path}/feed"), destination=dest, text_column="body", columns="post_id:integer")
    result = run_feed_job(spark, job, fixture_lexicon(spark), aside, f"{tmp_path}/staging")
    assert (result.rows_written, result.null_text_rows, result.damaged_lines) == (5, 1, 4)
    rows = sorted((r.post_id, [t.surface_form for t in r.token]) for r in read(spark, dest).collect())
    assert rows == [(0, ["猫", "は"]), (0, ["猫", "は"]), (2, []), (3, ["猫", "は"]), (4, ["寿司", "。"])]
    assert sorted(r.line for r in read(spark, aside).collect()) == sorted(DAMAGED[6:8] * 2)
    wrong = TokenizeJob(source=job.source, destination=dest, text_column="body", columns="post_id:number")
    with pytest.raises(JobOptionError):
        run_feed_job(spark, wrong, fixture_lexicon(spark), aside, f"{tmp_path}/staging")
    assert read(spark, dest).count() == 5


def test_each_line_is_parsed_once(spark, tmp_path, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    def count(line):
        parsed.add(1)
        return line
    monkeypatch.setattr(feed, "read_feed", lambda lines, *options: read_feed(
        lines.select(F.udf(count, "string").asNondeterministic()("value").alias("value")), *options))
    spark.createDataFrame([('{"post_id":1,"body":"猫"}',), ('{"post_id":',)], "value string").write.text(f"{tmp_path}/feed")
    job = TokenizeJob(source=Table(path=f"{tmp_path}/feed"), destination=Table(path=f"{tmp_path}/tokens"),
                      text_column="body", columns="post_id:integer")
    run_feed_job(spark, job, fixture_lexicon(spark), Table(path=f"{tmp_path}/damaged"), f"{tmp_path}/staging")
    assert parsed.value == 2
