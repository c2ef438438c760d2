"""Latest-revision merge: newest revision wins, tombstones, repeat safety."""

from fixture_lexicon import fixture_lexicon
from morphspark.plans.merge import empty_state, merge_latest, visible

SCHEMA = "post_id bigint, revision bigint, body string"


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def table(state):
    return sorted((r.post_id, r.revision, "".join(t.surface_form for t in r.token))
                  for r in visible(state).collect())


def saved(spark, state, folder, name):
    """Write a state and read it back, as the jobs do between merges."""
    path = str(folder / name)
    state.write.parquet(path)
    return spark.read.parquet(path)


def test_newest_revision_wins_and_null_deletes(spark, tmp_path):
    lex = fixture_lexicon(spark).compile()
    # Made-up posts and revisions; post 3's newest revision has NULL text.
    first = rows(spark, [(1, 1, "猫"), (2, 1, "寿司"), (3, 1, "名前"), (1, 1, "猫")])
    state = saved(spark, merge_latest(empty_state(spark), first, lex), tmp_path, "s1")
    assert table(state) == [(1, 1, "猫"), (2, 1, "寿司"), (3, 1, "名前")]
    second = rows(spark, [(1, 3, "猫は寿司"), (1, 2, "名前"), (3, 2, None), (2, 1, "寿司")])
    state2 = saved(spark, merge_latest(state, second, lex), tmp_path, "s2")
    assert table(state2) == [(1, 3, "猫は寿司"), (2, 1, "寿司")]
    # An older revision arriving late never replaces a newer one, and a
    # re-delivered revision of a deleted post does not bring it back.
    third = rows(spark, [(1, 2, "名前"), (3, 1, "名前")])
    state3 = saved(spark, merge_latest(state2, third, lex), tmp_path, "s3")
    assert table(state3) == table(state2)
    # Applying the same merge twice changes nothing.
    again = merge_latest(state3, second, lex)
    assert table(again) == table(state3)


def test_stored_tokens_are_not_grouped_again(spark, tmp_path):
    lex = fixture_lexicon(spark).compile()
    # Made-up posts.
    state = saved(spark, merge_latest(empty_state(spark), rows(spark, [(1, 1, "猫"), (2, 1, None)]), lex), tmp_path, "s")
    merged = merge_latest(state, rows(spark, [(1, 2, None), (2, 2, "寿司"), (None, 1, "猫")]), lex)
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "token" in line]
    assert sorted((r.post_id or 0, r.revision, r.deleted, r.token and len(r.token)) for r in merged.collect()) == [
        (0, 1, False, 1), (1, 2, True, None), (2, 2, False, 1)]
