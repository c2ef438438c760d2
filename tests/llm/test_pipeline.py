"""All stages of the corpus pipeline on documents made up for this test, odd ones included."""

import random

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "key string, keep int, repeats string, row long")


def sentence(rng, words):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(words))


def test_stages_keep_odd_documents_apart(spark, tmp_path):
    rng = random.Random(7)
    passage = sentence(rng, 70)
    unique = [sentence(rng, 120) for _ in range(30)]
    texts = [(i, t) for i, t in enumerate(unique)]
    texts += [(3, sentence(rng, 90)), (None, sentence(rng, 90)), (None, sentence(rng, 90))]     # repeated and missing ids
    texts += [(100, unique[0]), (None, unique[1]), (101, unique[2] + " more")]                  # copies
    texts += [(200 + i, f"{sentence(rng, 100)} {passage} {sentence(rng, 100)}") for i in range(3)]
    texts += [(300, None), (301, ""), (302, "too short"), (303, sentence(rng, 20_000))]
    rows = [(i, t, "en", ["a", "b", None][k % 3], len(t or ""), "k", 1, "r", k) for k, (i, t) in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
        docs.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept[name] = docs.collect()
    clean = len(texts) - 3
    assert len(kept["quality rules"]) == clean
    assert len(kept["near-duplicates"]) == clean - 3
    assert sum(r.doc_id is None for r in kept["near-duplicates"]) in (2, 3)
    assert sum(r.doc_id == 3 for r in kept["near-duplicates"]) == 2
    after = kept["repeated passages"]
    assert len(after) == clean - 3 and all(passage[20:-20] not in r.text for r in after)
    before = {r.row: r.text for r in kept["near-duplicates"]}
    assert all(r.text == before[r.row] for r in after if not 200 <= (r.doc_id or 0) < 300)
    assert all((r.key, r.keep, r.repeats) == ("k", 1, "r") for r in kept["source mix"])
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(tokens) == len(kept["source mix"]) and all(t.exact for t in tokens)
    assert corpus_pipeline.run(spark, folder).count() == len(tokens)
