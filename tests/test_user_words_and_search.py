"""User dictionaries and search against plain Python. All posts are made up for these tests."""

import math

import pytest

from exhaustive import Dictionary
from exhaustive import tokenize as plain_tokens
from fixture_lexicon import CHAR_CLASSES, CONNECTIONS, UNKNOWN, WORDS, fixture_lexicon
from morphspark.operators.tokenize import tokenize

# surface, left_id, right_id, cost
USER_WORDS = [("猫は", 1, 1, 1000), ("寿司が食べたい", 1, 1, 2000), ("関西国際空港第二ターミナル前", 1, 1, 3000),
              ("Spark 41", 1, 1, 500), ("で。ある", 1, 1, 1), ("名前", 1, 1, 2999), ("高い", 1, 1, 99999)]
TEXTS = ["吾輩は猫である。", "猫は寿司が食べたい。寿司が食べた", "関西国際空港第二ターミナル前で、関西国際空港第二ターミナル", "猫はSpark 41。",
         "名前はまだ無い", "で。ある", "高い", "寿司が", "", "関西国際空港第二ターミナル前" * 2]
USER_SCHEMA = "surface string, left_id int, right_id int, cost int, part_of_speech string"


def plain_dictionary(user=()):
    words = [(e, s, c, c, cost, pos, base) for (e, s, c, cost, pos, base) in WORDS]
    words += [(1000 + i, s, left, right, cost, "名詞,固有名詞,一般,*", s) for i, (s, left, right, cost) in enumerate(user)]
    return Dictionary(words, CONNECTIONS, CHAR_CLASSES, [(e, k, c, c, cost, pos) for (e, k, c, cost, pos) in UNKNOWN])


@pytest.fixture(scope="module")
def extended(spark):
    rows = [(*w, "名詞,固有名詞,一般,*") for w in USER_WORDS]
    own = spark.createDataFrame([*rows, rows[0], ("", 1, 1, 0, "x"), (None, 1, 1, 0, "x")], USER_SCHEMA)
    shipped = fixture_lexicon(spark)
    both = shipped.with_user_words(own)
    assert shipped.words.count() == len(WORDS) and both.words.count() == len(WORDS) + len(USER_WORDS)
    return both.compile()


@pytest.mark.parametrize("mode", ["NORMAL", "SEARCH", "EXTENDED"])
def test_user_words_compete_by_cost(spark, extended, mode):
    texts = spark.createDataFrame([(t,) for t in TEXTS], "body string")
    found = {r.body: [tuple(t) for t in r.token] for r in tokenize(texts, "body", extended, mode).collect()}
    assert found == {t: plain_tokens(t, plain_dictionary(USER_WORDS), mode) for t in TEXTS}


def test_texts_without_user_words_keep_their_tokens(spark, extended):
    texts = [t for t in TEXTS if not any(w[0] in t for w in USER_WORDS)]
    found = tokenize(spark.createDataFrame([(t,) for t in texts], "body string"), "body", extended)
    assert {r.body: [tuple(t) for t in r.token] for r in found.collect()} == {
        t: plain_tokens(t, plain_dictionary()) for t in texts}


POSTS = [(1, "猫は寿司が食べたい。"), (2, "寿司、寿司、寿司"), (3, "猫は猫である。名前はまだ無い。"), (4, ""), (5, "寿司"), (6, "寿司"),
         (7, "Sparkの猫"), (8, "。、"), (9, "関西国際空港で寿司")] + [(20 + i, "名前は猫") for i in range(15)]
QUERIES = ["寿司", "猫の名前", "猫、寿司", "関西国際空港", "無い物", "。", "", "猫", "猫", "名前は"]


def plain_ranking(query, terms, posts, top=10):
    n, mean = len(posts), sum(map(len, posts.values())) / len(posts)
    wanted = sorted(set(terms), key=lambda t: (sum(t in p for p in posts.values()), t))
    scores = []
    for post, words in posts.items():
        if wanted and all(t in words for t in wanted):
            score = 0.0
            for t in sorted(wanted):
                df, tf = sum(t in p for p in posts.values()), words.count(t)
                score += math.log(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (
                    tf + 1.2 * (0.25 + 0.75 * len(words) / mean))
            scores.append((-round(score, 6), post))
    return [(query, i + 1, post, -s) for i, (s, post) in enumerate(sorted(scores)[:top])]
