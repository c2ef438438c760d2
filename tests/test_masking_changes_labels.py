"""Masked names, effects of a new dictionary, and guessed labels. All posts and names are made up for these tests."""

import math
from collections import Counter, defaultdict

import pytest

from exhaustive import Dictionary
from exhaustive import tokenize as plain_tokens
from fixture_lexicon import CHAR_CLASSES, CONNECTIONS, UNKNOWN, WORDS, fixture_lexicon
from morphspark.plans.dictionary_changes import dictionary_changes
from morphspark.plans.labels import guess_labels
from morphspark.plans.masking import mask_names

NAMES = [("猫田", 1, 1, 2000, "名詞,固有名詞,人名,姓"), ("寿司子", 1, 1, 2000, "名詞,固有名詞,人名,名"),
         ("猫田屋", 1, 1, 2000, "名詞,固有名詞,組織,*")]
USER_SCHEMA = "surface string, left_id int, right_id int, cost int, part_of_speech string"


@pytest.fixture(scope="module")
def shipped(spark):
    return fixture_lexicon(spark).compile()


@pytest.fixture(scope="module")
def with_names(spark):
    return fixture_lexicon(spark).with_user_words(spark.createDataFrame(NAMES, USER_SCHEMA)).compile()


def test_names_are_masked_in_every_text(spark, with_names):
    rows = [(1, "猫田寿司子は\n 猫。", "猫田屋で猫田が", "〔人名〕〔人名〕は\n 猫。", "猫田屋で〔人名〕が", 3),
            (2, None, "猫田屋で猫田が", None, "猫田屋で〔人名〕が", 1), (3, "", None, "", None, 0),
            (4, "猫は　ﾈｺ が", "猫", "猫は　ﾈｺ が", "猫", 0), (None, None, None, None, None, 0)]
    rows.append(rows[0])
    posts = spark.createDataFrame([r[:3] for r in rows], "post_id int, title string, body string")
    found = mask_names(posts, ["title", "body"], with_names)
    assert found.columns == ["post_id", "title", "body", "names"]
    assert Counter(map(tuple, found.collect())) == Counter((r[0], *r[3:]) for r in rows)


def plain_changes(posts, old, new):
    times, ids = Counter(), defaultdict(set)
    for post, text in posts:
        sides = [plain_tokens(text, d, "NORMAL") if text else [] for d in (old, new)]
        piece, at = ([], []), [0, 0]
        for side in sides:
            side.reverse()
        while sides[0] or sides[1]:
            k = 0 if at[0] <= at[1] else 1
            token = sides[k].pop()
            piece[k].append(tuple(token))
            at[k] += len(token[0])
            if at[0] == at[1]:
                if piece[0] != piece[1]:
                    key = tuple(piece[0]), tuple(piece[1])
                    times[key] += 1
                    ids[key].add(post)
                piece = [], []
    return {key: (n, len(ids[key])) for key, n in times.items()}


def test_changes_between_dictionaries_equal_plain_python(spark, shipped, with_names):
    posts = [(1, "猫田屋で猫田が猫田が寿司。"), (1, "猫田屋で猫田が猫田が寿司。"), (2, "猫田が"), (3, "猫は寿司が食べたい"), (4, None), (5, ""),
             (6, "寿司子、寿司子は𠮷猫田"), (7, "関西国際空港で猫田屋、" * 40)]
    own = [(e, s, c, c, cost, pos, base) for (e, s, c, cost, pos, base) in WORDS]
    rest = CONNECTIONS, CHAR_CLASSES, [(e, k, c, c, cost, pos) for (e, k, c, cost, pos) in UNKNOWN]
    old = Dictionary(own, *rest)
    new = Dictionary(own + [(1000 + i, s, a, b, cost, pos, s) for i, (s, a, b, cost, pos) in enumerate(NAMES)], *rest)
    frame = spark.createDataFrame(posts, "post_id int, body string")

    def found(*sides):
        return {(tuple(map(tuple, r.old_tokens)), tuple(map(tuple, r.new_tokens))): (r.occurrences, r.posts)
                for r in dictionary_changes(frame, "body", *sides).collect()}
    expected = plain_changes(posts, old, new)
    assert len(expected) == 3 and found(shipped, with_names) == expected
    assert found(with_names, shipped) == {(b, a): n for (a, b), n in expected.items()}
    assert found(shipped, shipped) == {}


def test_labels_follow_naive_bayes(spark, shipped):
    posts = [(1, "news", "猫は猫。"), (2, " News\n", "寿司が"), (3, "qa", "寿司、寿司"), (3, "qa", "寿司、寿司"), (4, "qa", None),
             (5, None, "猫が寿司"), (6, "  ", "寿司 寿司"), (7, None, ""), (8, "", "Spark"), (9, None, None), (5, None, "猫が寿司")]
    frame = spark.createDataFrame(posts, "post_id int, channel string, body string")
    # Lemmas of the training rows, repeated rows counting again.
    words = {"news": Counter({"猫": 2, "は": 1, "寿司": 1, "が": 1}), "qa": Counter({"寿司": 4})}
    asked = {5: ["猫", "が", "寿司"], 6: ["寿司", "寿司"], 7: [], 8: []}
    expected = {}
    for post, lemmas in asked.items():
        scores = {c: math.log(2 / 4) + sum(math.log((n[w] + 1) / (n.total() + 4)) for w in lemmas) for c, n in words.items()}
        best = min(scores, key=lambda c: (-scores[c], c))
        expected[post] = best, math.exp(scores[best]) / sum(map(math.exp, scores.values()))
    found = guess_labels(frame, "body", "channel", ["post_id"], shipped).collect()
    assert sorted(r.post_id for r in found) == sorted(expected)
    for r in found:
        assert r.channel == expected[r.post_id][0] and r.probability == pytest.approx(expected[r.post_id][1])
    untrained = guess_labels(frame.where("channel is null"), "body", "channel", ["post_id"], shipped)
    assert untrained.columns == ["post_id", "channel", "probability"] and untrained.count() == 0


def test_masks_and_changes_join_nothing(spark, shipped, with_names):
    posts = spark.createDataFrame([(1, "猫", "猫田")], "post_id int, title string, body string")
    for found in (mask_names(posts, ["title", "body"], with_names), dictionary_changes(posts, "body", shipped, with_names)):
        assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
