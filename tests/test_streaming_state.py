"""Streams that keep a state: changes per batch, folded now and then. All posts are made up for these tests."""

from collections import Counter
from datetime import datetime, timezone

import pytest

from fixture_lexicon import fixture_lexicon
from morphspark.plans.merge import STATE_SCHEMA, changed_rows, visible
from morphspark.streaming import jobs

SCHEMA = "post_id long, revision long, posted_at timestamp, body string"
HOURS = [datetime(2026, 1, 1, h, 30, tzinfo=timezone.utc) for h in range(3)]
# One list for each batch. Post 2 is deleted, and an old revision of it arrives late.
BATCHES = [[(1, 1, HOURS[0], "猫"), (2, 1, HOURS[0], "寿司")], [(1, 3, HOURS[1], "猫は寿司"), (2, 2, HOURS[1], None)],
           [(1, 2, HOURS[0], "猫"), (2, 1, HOURS[0], "寿司")], [(3, 1, HOURS[2], "猫"), (3, 1, HOURS[2], "猫")],
           [(4, 1, HOURS[0], "名前")]]


@pytest.mark.parametrize("fold_every", [2, 100])
def test_state_after_several_batches(spark, tmp_path, monkeypatch, fold_every):
    monkeypatch.setattr(jobs, "FOLD_EVERY", fold_every)
    lexicon = fixture_lexicon(spark).compile()
    posts, counts = str(tmp_path / "posts"), str(tmp_path / "counts")
    assert jobs.current_state(spark, posts).count() == jobs.current_counts(spark, counts).count() == 0
    for rows in BATCHES:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in"))
        jobs.upsert_stream(stream, lexicon, posts, str(tmp_path / "c1")).awaitTermination()
        jobs.hourly_counts_stream(stream, lexicon, counts, str(tmp_path / "c2")).awaitTermination()
    found = {(r.post_id, r.revision, "".join(t.surface_form for t in r.token))
             for r in visible(jobs.current_state(spark, posts)).collect()}
    assert found == {(1, 3, "猫は寿司"), (3, 1, "猫"), (4, 1, "名前")}
    expected = Counter((row[2].hour, noun) for rows in BATCHES for row in rows
                       for noun in ("猫", "寿司", "名前") if noun in (row[3] or ""))
    assert {(r.hour.hour, r.lemma): r.occurrences for r in jobs.current_counts(spark, counts).collect()} == expected
    full = [p.name for p in (tmp_path / "posts").iterdir() if p.name.startswith("full")]
    assert sorted(full) == (["full-1", "full-3"] if fold_every == 2 else [])


def test_merging_leaves_stored_tokens_unread(spark, tmp_path):
    state, path = [(1, 1, False, []), (1, 3, False, []), (2, 1, True, None)], str(tmp_path / "state")
    spark.createDataFrame(state, STATE_SCHEMA).write.parquet(path)
    rows = spark.createDataFrame([(1, 2, "猫"), (2, 2, "猫")], "post_id long, revision long, body string")
    changes = changed_rows(spark.read.parquet(path), rows, fixture_lexicon(spark))
    assert [(r.post_id, r.revision) for r in changes.collect()] == [(2, 2)]
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet [post_id" in plan
    assert not [line for line in plan.splitlines() if "FileScan parquet" in line and "token" in line.split("ReadSchema")[1]]
