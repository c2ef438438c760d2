"""Phrases, manifests and languages against plain versions, on texts made up for these tests."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from morphspark.llm import languages, manifest, phrases

SCHEMA = "doc_id long, lang string, text string, phrase string, n long"


# ---- phrases -----------------------------------------------------------------------

def plain_collocations(rows, threshold, top, percent=80):
    counts, words_of = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {k: n for k, n in found.items() if len(k) > 1 and n >= threshold}
        inside = lambda a, b: any(b[i:i + len(a)] == a for i in range(len(b) - len(a) + 1))
        kept = {k: n for k, n in frequent.items()
                if not any(len(b) > len(k) and inside(k, b) and 100 * m >= percent * n for b, m in frequent.items())}
        ranked = []
        for k, a in kept.items():
            score, cut = min((2_000_000 * a // (found[k[:i]] + found[k[i:]]), i) for i in range(1, len(k)))
            ranked.append((-score, -a, " ".join(k).encode(), found[k[:cut]], found[k[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, words_of[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def test_collocations_equal_plain_counting(spark):
    rng = random.Random(4)
    vocabulary = ["the", "The", "of", "São", "Paulo", "new", "york", "new\tyork", "a", "b,", "c.", "d\n", "é", "日本"]
    rows = [(rng.choice(["en", "pt", None, "und"]), " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(40))))
            for _ in range(300)]
    rows += [("en", None), ("en", ""), (None, " \t "), ("en", "new york of " * 3000), ("en", "x")]
    rows += [("en", "san francisco bay area")] * 12
    docs = spark.createDataFrame([(i, *r, "clash", 1) for i, r in enumerate(rows)], SCHEMA).repartition(5)
    for top in (1000, 7):
        found = phrases.mine_phrases(docs, threshold=12, top=top)
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 12, top)


def test_phrases_of_empty_tables(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(1)
    keys = np.r_[rng.integers(0, 5000, 40_000), np.repeat(rng.integers(10_000, 10_050, 50), 100)].astype(np.uint32)
    rng.shuffle(keys)
    summary = phrases.Summary(counters=len(keys) // 60 + 1, threshold=60)
    for part in np.array_split(keys, 37):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
    found, counts = np.unique(keys, return_counts=True)
    assert set(found[counts >= 60]) <= set(summary.frequent())
    assert summary.lost < 60 and summary.size <= summary.counters


# ---- manifest ----------------------------------------------------------------------

def plain_manifest(rows):
    """doc_id, leaf, subroot, root and folded root of rows ``(doc_id, source, leaf)``."""
    digest = lambda text: sha256(text.encode()).hexdigest()

    def tree(nodes):
        steps, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for i, p in enumerate(at):
                run = nodes[p // 3 * 3:p // 3 * 3 + 3]
                steps[i].append(("".join(run[:p % 3]), "".join(run[p % 3 + 1:])))
                at[i] = p // 3
            nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
        return nodes[0], steps

    by_source = defaultdict(list)
    for doc, source, leaf in rows:
        by_source[source].append((doc is not None, doc, leaf))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(by_source[s])]) for s in order]
    root, above = tree([t[0] for t in trees])
    return sorted((str(doc), leaf, trees[k][0], root, tuple(trees[k][1][i] + above[k]))
                  for k, s in enumerate(order) for i, (_, doc, leaf) in enumerate(sorted(by_source[s])))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 28, "": 3, "é": 4, "z": 83}, {str(i): 1 for i in range(10)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i, source, sha256(f"{source}{i}".encode()).hexdigest()) for source, n in sizes.items() for i in range(n)]
    rows += rows[:2]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, source string, leaf string, size int, low int")
    proven = manifest.prove(frame.repartition(4), "source", ["doc_id"]).withColumn(
        "folded", manifest.fold(F.col("leaf"), F.col("steps")))
    found = proven.collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, tuple((s.before, s.after) for s in r.steps))
                  for r in found) == plain_manifest(rows)
    assert all(r.folded == r.root for r in found)


def test_manifest_of_an_empty_table(spark):
    assert manifest.prove(spark.createDataFrame([], "doc_id long, source string, leaf string"),
                          "source", ["doc_id"]).collect() == []


def test_leaves_tell_null_from_text(spark):
    frame = spark.createDataFrame([(None, "é"), ("", "-"), ("-", None)], "a string, b string")
    found = {r[0] for r in frame.select(manifest.leaf_digest([F.col("a"), F.col("b")])).collect()}
    assert found == {sha256(t.encode()).hexdigest() for t in ("-2:é", "0:1:-", "1:--")}


# ---- languages ---------------------------------------------------------------------

SOUNDS = {"xx": ("ka", "ti", "ro", "mu"), "yy": ("sch", "ung", "ölt", "ein"), "zz": ("и", "да", "го", "ст")}


def invented(rng, lang, words):
    """A text in a made-up language."""
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_held_out_languages_and_mixtures(spark):
    rng = random.Random(2)
    rows = [(i, lang, invented(rng, lang, 60), "clash", 1) for i in range(40) for lang in SOUNDS]
    rows += [(1000, None, invented(rng, "xx", 10), "", 1), (1001, "xx", None, "", 1), (1002, "yy", "", "", 1)]
    model = languages.learn_languages(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert model.languages == sorted(SOUNDS)
    new = [(lang, invented(rng, lang, n)) for lang in SOUNDS for n in (3, 50, 400_000 if lang == "yy" else 80)]
    texts = [t for _, t in new] + [invented(rng, "xx", 120) + " " + invented(rng, "zz", 60), None, "", "12 + 3 = 15!", "_"]
    held = spark.createDataFrame(list(enumerate(texts)), "at int, text string")
    found = [r.p for r in held.select("at", languages.identify(model, spark)("text").alias("p")).orderBy("at").collect()]
    assert [f.lang_pred for f in found[:len(new)]] == [lang for lang, _ in new]
    mixed = found[len(new)]
    assert mixed.languages == ["xx", "zz"] and abs(mixed.shares[0] - 2 / 3) < 0.05
    assert all((f.lang_pred, f.score) == ("und", 0.0) for f in found[len(new) + 1:])
    assert all(0 <= f.score <= 1 for f in found)


def test_nothing_learned(spark):
    model = languages.learn_languages(spark.createDataFrame([], SCHEMA))
    row = spark.createDataFrame([("some text",)], "text string").select(languages.identify(model, spark)("text").alias("p"))
    assert row.first().p.lang_pred == "und"
