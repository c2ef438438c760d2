"""Checks against plain Python: BPE, mixing, sharding, URL verdicts and line rules."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from morphspark.llm import bpe, line_cleaning, mixing, sharding, url_filter
from morphspark.llm.frames import WORD

TEXTS = [None, "", " ", "one two", "a b\n\nA B C d", "x" * 3000, "it's 12 o'clock\x1c\x1f ok",
         "漢字 と かな 𝒳 ٣", "same text here", "same text here", "tail  \n\n  "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 4 else None, t, "s%d" % (i % 3) if i % 5 else None, "en", i)
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, row int")


def test_bpe_equals_public_encoder():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    own = bpe.Vocabulary(ranks)
    public = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    chance = random.Random(5)
    made_up = ["".join(chance.choice("ab 's\n\t\x1c\x85 é漢ん𝒳1٣#|LLl") for _ in range(40))
               for _ in range(2000)]
    for text in made_up + [t for t in TEXTS if t]:
        assert own.encode(text) == public.encode_ordinary(text)
    for slot, key in enumerate(own.whole.keys):
        assert own.whole.find(key) == slot
    assert own.whole.find(b"no such token here") == -1


def test_bpe_round_trip(spark, docs):
    vocabulary = bpe.share_vocabulary(spark)
    back = (bpe.encode_documents(docs, vocabulary)
            .select("text", bpe.decoder(vocabulary)(F.col("ids")).cast("string").alias("back")))
    rows = back.collect()
    assert len(rows) == len(TEXTS) and all((r.text or "") == r.back for r in rows)
    assert bpe.encode_documents(docs.limit(0), vocabulary).count() == 0


def _targets(sizes, weights, total):
    """Share by weight, again and again, until no source is above its limit."""
    limits, out = [2 * s for s in sizes], [0.0] * len(sizes)
    full, left = set(), total
    while left > 1e-9 and len(full) < len(sizes):
        weight = sum(weights[i % 3] for i in range(len(sizes)) if i not in full)
        shares = {i: left * weights[i % 3] / weight for i in range(len(sizes)) if i not in full}
        left = 0.0
        for i, share in shares.items():
            out[i] += share
            if out[i] >= limits[i]:
                left += out[i] - limits[i]
                out[i] = limits[i]
                full.add(i)
    return out


def test_mix_meets_targets(spark):
    sizes = [40, 900, 3000, 10, 700, 0]
    names = ["a", "b", "c", "d", "é", None]
    rows = [(0, n, 0) for n in names] + [
        (100 * i + k, n, size // 10) for i, (n, size) in enumerate(zip(names, sizes)) for k in range(10)]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                  "row long, doc_id long, source string, size long")
    placed, pieces = mixing.mix(frame, block_words=7)
    got = (placed.join(pieces.groupBy("row").agg(F.sum("taken").alias("taken")), "row", "left")
           .fillna(0, ["taken"]).collect())
    expected = _targets(sizes, [5, 2, 1], 1.5 * sum(sizes))
    for name, target in zip(names, expected):
        own = [r for r in got if r.source == name]
        assert all(abs(r.target - target) < 1e-6 and r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 1
    slots = sorted(r.slot for r in pieces.select("slot").distinct().collect())
    order = [r.source for r in pieces.join(placed, "row").orderBy("slot").select("source").collect()]
    assert len(slots) == len(set(slots)) and len(set(order[:40])) >= 3


def test_mixed_documents(spark, docs):
    mixed = mixing.mix_documents(docs, block_words=2)
    assert mixed.columns == docs.columns
    whole = {t for t in TEXTS if t}
    assert all(any(r.text in t for t in whole) for r in mixed.collect())
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_mixed_documents_follow_the_schedule(spark, tmp_path):
    rows = [(i, "ab"[i % 2], "word " * 6) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").coalesce(1)
    sized = docs.select(F.col("doc_id").alias("row"), "doc_id", "source", F.lit(6).cast("long").alias("size"))
    slots = {}
    for r in mixing.mix(sized, block_words=12)[1].collect():
        slots[r.row, r["pass"]] = min(r.slot, slots.get((r.row, r["pass"]), r.slot))
    expected = [row for _, row in sorted((slot, row) for (row, _), slot in slots.items())]
    mixing.mix_documents(docs, block_words=12).write.parquet(str(tmp_path / "mixed"))
    files = sorted((tmp_path / "mixed").glob("*.parquet"))
    assert [r.doc_id for f in files for r in spark.read.parquet(str(f)).collect()] == expected


def test_shards_balance_and_keep_copies_together(spark, docs):
    rows = sharding.shard_documents(docs, 3).collect()
    assert len(rows) == len(TEXTS)
    assert len({r.shard for r in rows if r.text_crc32 == rows[-1].text_crc32}) == 1
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr(
        "concat(id, repeat('x', cast(500 * rand(3) as int)))").alias("text"))
    sizes = [r[1] for r in sharding.shard_documents(many, 7).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 2
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_url_parts_and_rules(spark):
    urls = {
        "https://WWW.a.Example.net/en/1?q#f": ("www.a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.com/de/2": ("example.com", "/de/2", "example.com/de/", "block"),
        "http://badexample.com/de/2": ("badexample.com", "/de/2", None, None),
        "ftp://x.org/fr/#a": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://a.net?x=/": ("a.net", "", None, None), "a.net/x": ("", "", None, None),
        None: ("", "", None, None), "": ("", "", None, None), "http://b.net/://c": ("b.net", "/://c", "net/", "block"),
    }
    frame = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] + [(0, list(urls)[0], "h")],
                                  "page_id long, url string, host string")
    rows = url_filter.filter_urls(frame).collect()
    assert len(rows) == len(urls) + 1
    for r in rows:
        host, path, rule, verdict = list(urls.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict in ("allow", "block") and (verdict is None or r.verdict == verdict)
    assert url_filter.filter_urls(frame.limit(0)).count() == 0


def test_url_models_agree_with_held_out_labels(spark):
    made_up = spark.range(1500).selectExpr(
        "id as page_id", "concat('https://', if(id % 2 = 0, 'quiet-garden', 'zxqj7'), id, '.de/', "
        "if(id % 3 > 0, 'u', if(id % 2 = 0, 'g', 'b')), '/') as url")
    rules = [("allow", "de/g/"), ("block", "de/b/")]
    rows = url_filter.filter_urls(made_up, rules=rules).where("rule is null").collect()
    right = sum((r.verdict == "allow") == (r.page_id % 2 == 0) for r in rows)
    assert right / len(rows) > 0.9


def test_line_rules():
    body = "A plain sentence of ten words stands here for all.\n"
    menu = "Home | News | Sport | Contact | About | Login"
    text, lost = line_cleaning.clean(body * 3 + menu)
    assert text == (body * 3).rstrip("\n") and 0 < lost < 0.4
    assert line_cleaning.clean(body) == (body, 0.0)
    words = "a b c d e f a b c d e g a b c".encode().split()
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    brute = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    assert line_cleaning.repeated_words(words) == len(brute)


def test_line_cleaning_counts(spark, docs):
    rows = line_cleaning.quality_rules(docs).collect()
    expected = docs.select(F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))).collect()
    assert sorted(r.n_words for r in rows) == sorted(r[0] for r in expected)
    assert all(r.base_failed for r in rows if r.n_words < 10)
    assert line_cleaning.clean_documents(docs).columns == docs.columns
