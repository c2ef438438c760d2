"""Lattice steps against the exhaustive enumerator, and analytics against
plain Python over the same tokens."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from exhaustive import SEGMENT, Dictionary
from fixture_lexicon import CHAR_CLASSES, CONNECTIONS, UNKNOWN, WORDS, fixture_lexicon
from morphspark.operators.tokenize import explode_tokens, tokenize
from morphspark.plans import analytics as A

# Made-up posts: (post_id, revision, channel, author_id, text); repeats and NULLs included.
POSTS = [
    (1, 1, "news", 10, "関西国際空港で、寿司が食べたい。"),
    (1, 2, "news", 10, "猫はSpark 41。猫は寿司。"),
    (2, 1, None, None, "吾輩わがはいは猫である。名前はまだ無い。"),
    (3, 1, "chat", 10, "スパークは、ス パ ー ク。"),
    (3, 1, "chat", 10, "スパークは、ス パ ー ク。"),
    (4, 1, "Chat", 11, None),
    (5, 1, "chat", 11, ""),
    (6, 1, "qa", 12, "名前名前猫猫、𠮷は漢字です！"),
]
SCHEMA = "post_id bigint, revision bigint, channel string, author_id bigint, body string"


@pytest.fixture(scope="module")
def lexicon(spark):
    return fixture_lexicon(spark).compile()


@pytest.fixture(scope="module")
def dictionary():
    return Dictionary([(e, s, c, c, cost, pos, base) for (e, s, c, cost, pos, base) in WORDS],
                      CONNECTIONS, CHAR_CLASSES,
                      [(e, k, c, c, cost, pos) for (e, k, c, cost, pos) in UNKNOWN])


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame(POSTS, SCHEMA)


@pytest.fixture(scope="module")
def tokens(spark, posts, lexicon):
    keep = ["post_id", "revision", "channel", "author_id"]
    nested = tokenize(posts, "body", lexicon, "NORMAL", "token", keep)
    return explode_tokens(nested, "token", keep).cache()


def expected_candidates(dictionary):
    known, unknown = Counter(), Counter()
    unknown_ids = {u[0] for u in UNKNOWN}
    for (pid, rev, _, _, text) in POSTS:
        if text is None:
            continue
        for k, seg in enumerate(SEGMENT.findall(text)):
            for (i, n, e, *_rest) in dictionary.candidates(seg, search=False):
                if e in unknown_ids:
                    cls = next(u[1] for u in UNKNOWN if u[0] == e)
                    unknown[(pid, rev, k, i, n, e, cls)] += 1
                else:
                    known[(pid, rev, k, i, n, e)] += 1
    return known, unknown


def rows_of(tokens):
    return [r.asDict() for r in tokens.collect()]


def lemma(r):
    return r["base_form"] if r["base_form"] is not None else r["surface_form"]


def test_lemma_frequency(tokens):
    rows = [r for r in rows_of(tokens) if not r["part_of_speech"].startswith("記号")]
    occ, posts = Counter(), defaultdict(set)
    for r in rows:
        occ[(lemma(r), r["part_of_speech"])] += 1
        posts[(lemma(r), r["part_of_speech"])].add(r["post_id"])
    got = {(r.lemma, r.part_of_speech): (r.occurrences, r.posts) for r in A.lemma_frequency(tokens).collect()}
    assert got == {k: (occ[k], len(posts[k])) for k in occ}


def test_unknown_rate_and_pos_by_channel(tokens):
    rows = rows_of(tokens)
    total, unknown, pos = Counter(), Counter(), Counter()
    for r in rows:
        total[r["channel"]] += 1
        unknown[r["channel"]] += r["base_form"] is None
        pos[(r["channel"], r["part_of_speech"].split(",")[0])] += 1
    got = {r.channel: (r.tokens, r.unknown_tokens) for r in A.unknown_rate_by_channel(tokens).collect()}
    assert got == {c: (total[c], unknown[c]) for c in total}
    got_pos = {(r.channel, r.pos1): r.tokens for r in A.pos_distribution_by_channel(tokens).collect()}
    assert got_pos == dict(pos)


def test_author_top_terms(tokens):
    counts = defaultdict(Counter)
    for r in rows_of(tokens):
        if r["author_id"] is not None and r["part_of_speech"].startswith("名詞"):
            counts[r["author_id"]][lemma(r)] += 1
    want = {}
    for a, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        for i, (l, n) in enumerate(ranked, 1):
            want[(a, i)] = (l, n)
    got = {(r.author_id, r.rank): (r.lemma, r.occurrences) for r in A.author_top_terms(tokens).collect()}
    assert got == want


def nested_rows(spark, posts, lexicon):
    return tokenize(posts, "body", lexicon, "NORMAL", "token", ["post_id", "channel"])


def test_bigrams_and_noun_phrases(spark, posts, lexicon):
    nested = nested_rows(spark, posts, lexicon).cache()
    bigrams, phrases, phrase_posts = Counter(), Counter(), defaultdict(set)
    for r in nested.collect():
        toks = r.token
        for a, b in zip(toks, toks[1:]):
            if not a.part_of_speech.startswith("記号") and not b.part_of_speech.startswith("記号"):
                bigrams[(a.surface_form, b.surface_form)] += 1
        run = []
        for t in list(toks) + [None]:
            if t is not None and t.part_of_speech.startswith("名詞"):
                run.append(t.surface_form)
                continue
            if len(run) >= 2:
                phrases["".join(run)] += 1
                phrase_posts["".join(run)].add(r.post_id)
            run = []
    got = {(r.first_surface, r.second_surface): r.occurrences
           for r in A.surface_bigram_counts(nested).collect()}
    assert got == dict(bigrams)
    got_p = {r.phrase: (r.occurrences, r.posts) for r in A.noun_phrases(nested).collect()}
    assert got_p == {p: (n, len(phrase_posts[p])) for p, n in phrases.items()}


def test_tfidf(spark, posts, lexicon):
    latest = A.latest_versions(posts.select("post_id", "revision", "body"))
    n_docs = latest.count()
    assert n_docs == 5      # post 1 at revision 2, posts 2, 3, 5 (empty) and 6; 4 has NULL
    toks = explode_tokens(tokenize(latest, "body", lexicon, "NORMAL", "token", ["post_id"]),
                          "token", ["post_id"])
    tf = defaultdict(Counter)
    for r in rows_of(toks):
        if not r["part_of_speech"].startswith("記号"):
            tf[r["post_id"]][lemma(r)] += 1
    df = Counter(l for c in tf.values() for l in c)
    want = {}
    for p, c in tf.items():
        scored = sorted(((n * math.log(n_docs / df[l]), l) for l, n in c.items()),
                        key=lambda x: (-x[0], x[1].encode("utf-8")))[:5]
        for i, (s, l) in enumerate(scored, 1):
            want[(p, i)] = (l, pytest.approx(s))
    got = {(r.post_id, r.rank): (r.lemma, r.score) for r in A.tfidf_top_terms(toks, n_docs).collect()}
    assert got == want


def test_quantiles_and_top_lemmas(spark, posts, lexicon, tokens):
    nested = nested_rows(spark, posts, lexicon)
    rows = A.token_count_quantiles(nested).collect()
    assert {r.q for r in rows} == {0.5, 0.9, 0.99}
    top = A.top_lemmas(tokens, 3).collect()
    counts = Counter(lemma(r) for r in rows_of(tokens) if not r["part_of_speech"].startswith("記号"))
    assert [r.occurrences for r in top] == sorted(counts.values(), reverse=True)[:3]
