"""Checks against brute force: near-duplicates, repeats, embeddings, scores, token files."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from morphspark.llm import (class_ngrams, components, embedding_join, near_duplicates,
                            repeated_passages, token_files)


def _roots(count, links):
    forest = components.Forest()
    for a, b in links:
        forest.link(a, b)
    return [forest.root(i) for i in range(count)]


def _made_up_texts():
    chance = random.Random(3)
    word = lambda: "".join(chance.choice("abcdefgh") for _ in range(4))
    texts = [None, "", "  ", "one two", "One  TWO", "x", "é漢 字"]
    for size in (12, 60, 150):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(edits):
                copy[chance.randrange(size)] = word()
            texts.append(" ".join(copy))
    return texts


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups(spark):
    texts = _made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, component string")
    sets = [_shingles(t) for t in texts]
    for percent in (80, 85):
        links = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and sets[j]
                 and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
        expected = _roots(len(texts), links)
        rows = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, percent).collect()}
        assert [rows[i].component_id for i in range(len(texts))] == expected
        assert all(rows[i].n_shingles == len(s) and rows[i].kept == (expected[i] == i)
                   for i, s in enumerate(sets))
    # Repeated rows and one without an id are compared like all others; different ones without words stay.
    worded = next(i for i, found in enumerate(sets) if found)
    again = docs.union(docs).union(spark.createDataFrame([(None, texts[worded], "x")], docs.schema))
    kept = near_duplicates.drop_near_duplicates(again)
    roots = _roots(len(texts), [
        (i, j) for i in range(len(texts)) for j in range(i) if sets[i] and sets[j]
        and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])])
    wordless = [i for i, found in enumerate(sets) if not found]
    assert wordless and kept.columns == docs.columns
    found = sorted(roots[worded if r.doc_id is None else r.doc_id] for r in kept.collect())
    assert found == sorted([*{r for i, r in enumerate(roots) if sets[i]}, *wordless])
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_are_compared_by_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_MEMBERS", 3)
    texts = [t for t in _made_up_texts() if t]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    parts = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    monkeypatch.undo()
    assert parts == {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(5))
    assert {r.node: r.component for r in rows.collect()} == (
        dict.fromkeys(range(1, 61), 0) | dict.fromkeys(range(101, 160), 100))


@pytest.mark.parametrize("parts", [5000, 2])
def test_repeated_bytes(spark, monkeypatch, parts):
    monkeypatch.setattr(repeated_passages, "PART_REGIONS", parts)
    chance, length = random.Random(9), 60
    text = lambda n: "".join(chance.choice("abcé ") for _ in range(n))
    passage = text(90)
    texts = [None, "", "short", text(300), text(80) + passage + text(70), passage + text(40),
             text(20) + passage[5:80] + text(90), "a" * 200, text(59), "same text " * 3, passage[:60]]
    texts += [texts[3], texts[4]]
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in repeated_passages.remove_repeats(docs, length).collect():
        own, gone = data[r.doc_id], set()
        for i in range(len(own) - length + 1):
            if starts[own[i:i + length]] > 1:
                gone.update(range(i, i + length))
        assert bytes(r.repeats.kept) == bytes(b for i, b in enumerate(own) if i not in gone)
        assert r.repeats.n_removed == len(gone)
        assert r.repeats.n_spans == sum(i - 1 not in gone for i in gone)
    assert repeated_passages.drop_repeats(docs, length).columns == docs.columns
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_regions_around_a_common_line_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART_REGIONS", 20)
    compared, searcher = spark.sparkContext.accumulator(0), repeated_passages._searcher

    def counting(length):
        search = searcher(length)

        def counted(group):
            compared.add(len(group))
            return search(group)
        return counted
    monkeypatch.setattr(repeated_passages, "_searcher", counting)
    chance = random.Random(3)
    text = lambda n: "".join(chance.choice("abcdefgh ") for _ in range(n))   # made up for the test
    line = text(40)
    texts = [text(150) + line + text(150) for _ in range(400)]
    texts.append(texts[0][50:] + text(9))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {r.doc_id: r.repeats.n_removed for r in repeated_passages.remove_repeats(docs, 100).collect()}
    assert removed == dict.fromkeys(range(401), 0) | {0: 290, 400: 290}
    assert compared.value < 100


def test_embedding_links(spark):
    chance = np.random.default_rng(4)
    vectors = chance.normal(size=(300, 12))
    vectors[50:120] = vectors[0] + 0.18 * chance.normal(size=(70, 12))
    vectors[7] = vectors[8]
    labels = [i % 2 for i in range(300)]
    odd = [(300, None, 0), (301, [0.0] * 12, 0), (302, [float("nan")] * 12, 0), (303, vectors[0].tolist(), None),
           (304, [None] * 12, 1), (305, vectors[0].tolist()[:5], 0), (306, [], 0)]
    rows = [(i, v.tolist(), l) for i, (v, l) in enumerate(zip(vectors, labels))] + odd
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    roots = _roots(307, np.argwhere(linked).tolist())
    got = {r.vec_id: r for r in embedding_join.link_vectors(frame).collect()}
    assert linked.sum() > 100 and len(got) == 307
    for i in range(307):
        assert got[i].n_links == (linked[i].sum() if i < 300 else 0)
        assert got[i].component_id == roots[i] and got[i].kept == (roots[i] == i)
    assert embedding_join.link_vectors(frame.limit(0)).count() == 0


def plain_tokens(text):
    return [*(text or "").encode().lower().split(), class_ngrams.END]


def test_class_scores(spark):
    chance = random.Random(2)
    kinds = [["the", "a", "one"], ["dog", "cat", "bird", "fish"], ["runs", "sleeps", "eats"]]
    made_up = [" ".join(chance.choice(k) for _ in range(6) for k in kinds) for _ in range(400)]
    texts = made_up + [None, "", "Quite NEW words", "the The", " \t\n", "\x0bdog\u00a0É  cat\r\n", "the dog runs " * 40_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = class_ngrams.score_texts(docs, F.col("doc_id") % 4 != 1).collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 4 != 1 for w in plain_tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        words = plain_tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert abs(r.base_score - base) < 1e-6 and r.train_tokens == total
        assert r.n_tokens == len(words) and r.n_known == sum(counts[w] > 0 for w in words)
    held_out = [r for r in rows if r.doc_id % 4 == 1 and r.doc_id < 400]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)
    assert class_ngrams.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert class_ngrams.score_texts(docs.limit(3), F.lit(False)).count() == 3


@pytest.mark.parametrize("size", [1, 3, 7, 60])
def test_rows_of_a_word_are_joined_across_batches(size):
    chance = random.Random(1)
    rows = sorted((chance.randrange(9), chance.randrange(4), chance.randrange(1, 5)) for _ in range(60))
    expected = Counter()
    for word, code, n in rows:
        expected[word, code] += n
    columns = [pa.array(words := [r[0] for r in rows]), *(pa.array([[r[k]] for r in rows], type=pa.list_(kind))
                                                          for k, kind in ((1, pa.int16()), (2, pa.int32())))]
    batch = pa.RecordBatch.from_arrays(columns, ["word", "codes", "counts"])
    joined = [r for b in class_ngrams._join_vectors(batch.slice(i, size) for i in range(0, 60, size)) for r in b.to_pylist()]
    found = Counter()
    for r in joined:
        for code, n in zip(r["codes"], r["counts"]):
            found[r["word"], code] += n
    assert found == expected and [r["word"] for r in joined] == sorted(set(words))


def test_rare_words_are_classed_by_their_neighbours(spark, monkeypatch):
    # Made-up words of two kinds that take turns; all end alike, so only neighbours tell them apart.
    chance = random.Random(5)
    kinds = [[f"{k}{i}xx" for i in range(430)] for k in "nv"]
    texts = [" ".join(chance.choice(k[:420]) for _ in range(12) for k in kinds) for _ in range(1200)]
    for i in range(420, 430):
        n, v = ([chance.choice(k[:420]) for _ in range(10)] for k in kinds)
        texts += [f"{a} {kinds[1][i]} {b} {c} {kinds[0][i]} {d}" for a, b, c, d in zip(n, n[::-1], v, v[::-1])]
    rare = [k[420:] for k in kinds]
    texts += [" ".join(w for pair in zip(*rare) for w in pair), " ".join(rare[0] + rare[1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = []
    for held in (class_ngrams.HELD_WORDS, 810):
        monkeypatch.setattr(class_ngrams, "HELD_WORDS", held)
        rows = class_ngrams.score_texts(docs, F.col("doc_id") < len(texts) - 2).orderBy("doc_id").collect()
        found.append([r.score for r in rows])
        assert rows[-2].base_score == pytest.approx(rows[-1].base_score)
        assert rows[-2].score > rows[-1].score + 3
    assert found[0] == pytest.approx(found[1])


def test_token_files_across_blocks(spark, tmp_path):
    lengths = [5, 0, 0, 17, 1, 40, 3]
    ids = [list(range(1, n + 1)) for n in lengths]
    frame = spark.createDataFrame([(i,) for i in ids], "ids array<int>").coalesce(1)
    token_files.write_token_files(frame, str(tmp_path / "made"), 50256)
    for block in (6, 16, 1 << 20):
        rows = token_files.count_tokens(spark, str(tmp_path / "made"), 50256, block_bytes=block)
        got = [(r.n_tokens, r.closed) for r in rows.orderBy("document").collect()]
        assert got == [(n, True) for n in lengths]
    (tmp_path / "open").mkdir()
    np.array([7, 9, 7, 7, 9, 1, 2], dtype="<u4").tofile(tmp_path / "open" / "a.bin")
    (tmp_path / "open" / "empty.bin").write_bytes(b"")
    rows = token_files.count_tokens(spark, str(tmp_path / "open"), 9, width=4, block_bytes=8)
    assert [(r.start, r.n_tokens, r.closed) for r in rows.orderBy("document").collect()] == [
        (0, 1, True), (2, 2, True), (5, 2, False)]
