"""Corpus analytics over tokenized rows.

Every function takes DataFrames of tokens, either flat (one row per token with
``position``, ``surface_form``, ``part_of_speech``, ``base_form`` and the row's
own columns) or nested (one row per text row with an array of tokens), and
returns a DataFrame. All of them are aggregations with map-side partial
aggregation, so a hot key (a very common word, or one account that writes a
tenth of all posts) is combined within each task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from morphspark.functions.text import lemma
from morphspark.session import written

SYMBOL_POS = "記号"   # top-level part of speech of punctuation, symbols and white space
NOUN_POS = "名詞"     # top-level part of speech of nouns


def is_symbol(part_of_speech: Column) -> Column:
    return part_of_speech.startswith(SYMBOL_POS)


def is_noun(part_of_speech: Column) -> Column:
    return part_of_speech.startswith(NOUN_POS)


def with_lemma(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn("lemma", lemma(F.col("base_form"), F.col("surface_form")))


def lemma_frequency(tokens: DataFrame) -> DataFrame:
    """lemma, part_of_speech, occurrences, posts (distinct post_id); symbols left out."""
    return (with_lemma(tokens.where(~is_symbol(F.col("part_of_speech"))))
            .groupBy("lemma", "part_of_speech")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.countDistinct("post_id").alias("posts")))


def inverted_index(tokens: DataFrame) -> DataFrame:
    """surface_form, post_ids (sorted distinct), occurrences; symbols left out.

    Pairs (surface, post) are made distinct first, so a posting list is built
    from one row per post however often the word repeats."""
    words = tokens.where(~is_symbol(F.col("part_of_speech")))
    per_post = words.groupBy("surface_form", "post_id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("surface_form").agg(
        F.array_sort(F.collect_list("post_id")).alias("post_ids"),
        F.sum("n").cast("bigint").alias("occurrences"))


def latest_versions(posts: DataFrame, key: str = "post_id", version: str = "revision",
                    text: str = "body") -> DataFrame:
    """For each key, its highest version, kept only if its text is not NULL;
    exact repeats of a row count once."""
    top = posts.groupBy(key).agg(F.max(version).alias("__top"))
    latest = (posts.join(top, key).where(F.col(version) == F.col("__top"))
              .drop("__top").dropDuplicates([key, version]))
    return latest.where(F.col(text).isNotNull())


def tfidf_top_terms(tokens: DataFrame, corpus_size: int, top: int = 5) -> DataFrame:
    """post_id, rank, lemma, score = tf * ln(N / df); best ``top`` per post.

    The counts per post are written once, as both tf and df come from them."""
    words = with_lemma(tokens.where(~is_symbol(F.col("part_of_speech"))))
    tf = written(words.groupBy("post_id", "lemma").agg(F.count(F.lit(1)).alias("tf")), "term-counts")
    df = tf.groupBy("lemma").agg(F.count(F.lit(1)).alias("df"))
    scored = tf.join(df, "lemma").withColumn(
        "score", F.col("tf") * F.log(F.lit(float(corpus_size)) / F.col("df")))
    w = Window.partitionBy("post_id").orderBy(F.col("score").desc(), F.col("lemma").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("post_id", F.col("rank").cast("int").alias("rank"), "lemma",
                    F.col("score").cast("double").alias("score")))


def unknown_word_inventory(tokens: DataFrame) -> DataFrame:
    """surface_form, part_of_speech, occurrences, posts over unknown tokens."""
    return (tokens.where(F.col("base_form").isNull())
            .groupBy("surface_form", "part_of_speech")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.countDistinct("post_id").alias("posts")))


def unknown_rate_by_channel(tokens: DataFrame) -> DataFrame:
    """channel, tokens, unknown_tokens, unknown_share."""
    return (tokens.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("tokens"),
                 F.count(F.when(F.col("base_form").isNull(), 1)).alias("unknown_tokens"))
            .withColumn("unknown_share", F.col("unknown_tokens") / F.col("tokens")))


def pos_distribution_by_channel(tokens: DataFrame) -> DataFrame:
    """channel, pos1 (part of speech up to its first comma), tokens."""
    return (tokens.withColumn("pos1", F.substring_index("part_of_speech", ",", 1))
            .groupBy("channel", "pos1").agg(F.count(F.lit(1)).alias("tokens")))


def author_top_terms(tokens: DataFrame, top: int = 10) -> DataFrame:
    """author_id, rank, lemma, occurrences: each author's most used nouns."""
    nouns = with_lemma(tokens.where(F.col("author_id").isNotNull()
                                    & is_noun(F.col("part_of_speech"))))
    counts = nouns.groupBy("author_id", "lemma").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("author_id").orderBy(F.col("occurrences").desc(), F.col("lemma").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("author_id", F.col("rank").cast("int").alias("rank"), "lemma", "occurrences"))


def noun_lemmas_by_hour(tokens: DataFrame, time_col: str = "posted_at") -> DataFrame:
    """hour, lemma rows of noun tokens (before counting)."""
    return (with_lemma(tokens.where(is_noun(F.col("part_of_speech"))))
            .select(utc_hour(F.col(time_col)).alias("hour"), "lemma"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour an instant falls in, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def utc_date(ts: Column) -> Column:
    """The UTC date an instant falls on, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    return F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(86400))) / 86400).cast("int"))


def daily_rising_terms(tokens: DataFrame, time_col: str = "posted_at", top: int = 10,
                       days: int = 7) -> DataFrame:
    """day, rank, lemma, occurrences, week_before, growth: each day's fastest rising nouns.

    ``week_before`` counts a lemma over the ``days`` before, days without posts
    included; ``growth`` compares the day with that average, each count raised by
    one a day so that new words don't divide by zero. The sums slide over one row
    for each lemma and day, so a common noun costs as many rows as there are days.
    """
    nouns = with_lemma(tokens.where(is_noun(F.col("part_of_speech")))).select(
        utc_date(F.col(time_col)).alias("day"), "lemma")
    daily = nouns.groupBy("day", "lemma").agg(F.count(F.lit(1)).alias("occurrences"))
    before = Window.partitionBy("lemma").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    growth = F.lit(days) * F.col("occurrences") / (F.col("week_before") + days)
    best = Window.partitionBy("day").orderBy(F.col("growth").desc(), F.col("lemma").asc())
    return (daily.withColumn("week_before", F.coalesce(F.sum("occurrences").over(before), F.lit(0)))
            .withColumn("growth", growth).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= top)
            .select("day", "rank", "lemma", "occurrences", "week_before", "growth"))


def compatible_form(text: Column) -> Column:
    """Unicode normalization form NFKC: half-width, full-width and decomposed characters become one."""
    def normalized(texts):
        import unicodedata

        import pyarrow as pa
        return pa.array([None if t is None else unicodedata.normalize("NFKC", t) for t in texts.to_pylist()],
                        type=pa.string())
    return F.arrow_udf(normalized, "string")(text)


def spelling_variants(tokens: DataFrame) -> DataFrame:
    """normal_form, surface_form, occurrences of words written in two or more ways.

    Surfaces that differ only in width, composition or the case of A-Z share a
    normal form. It is computed once for each distinct surface; symbols are left out.
    """
    counts = (tokens.where(~is_symbol(F.col("part_of_speech"))).groupBy("surface_form")
              .agg(F.count(F.lit(1)).alias("occurrences")))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    formed = counts.withColumn("normal_form", F.translate(
        compatible_form(F.col("surface_form")), capitals, capitals.lower()))
    ways = F.count(F.lit(1)).over(Window.partitionBy("normal_form"))
    return (formed.withColumn("__ways", ways).where(F.col("__ways") > 1)
            .select("normal_form", "surface_form", "occurrences"))


def segment_lengths(segments: DataFrame, group: str = "channel") -> DataFrame:
    """``group``, length (code points), segments: how many segments have each length."""
    return (segments.groupBy(group, F.length("segment").cast("bigint").alias("length"))
            .agg(F.count(F.lit(1)).alias("segments")))


def reading_index(entries: DataFrame, words: DataFrame) -> DataFrame:
    """reading, post_id, occurrences of dictionary words.

    ``entries`` has a post_id and entry_id for each token, ``words`` the
    entries' reading and part of speech. Symbols and words without a known
    reading (``*``) are left out. Tokens are counted by entry before readings
    are joined.
    """
    counts = entries.groupBy("post_id", "entry_id").agg(F.count(F.lit(1)).alias("n"))
    read = words.where(~is_symbol(F.col("part_of_speech")) & (F.col("reading") != "*")).select("entry_id", "reading")
    return counts.join(read, "entry_id").groupBy("reading", "post_id").agg(F.sum("n").alias("occurrences"))


def hourly_term_counts(tokens: DataFrame, time_col: str = "posted_at") -> DataFrame:
    """hour (UTC, truncated), lemma, occurrences of nouns."""
    return (noun_lemmas_by_hour(tokens, time_col).groupBy("hour", "lemma")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def surface_bigram_counts(nested: DataFrame, token_col: str = "token") -> DataFrame:
    """first_surface, second_surface, occurrences over adjacent tokens of one
    row, neither a symbol. Pairs are formed inside each row's token array."""
    tokens = F.col(token_col)
    pairs = F.zip_with(tokens, F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    kept = F.filter(pairs, lambda p: p["b"].isNotNull()
                    & ~is_symbol(p["a"]["part_of_speech"]) & ~is_symbol(p["b"]["part_of_speech"]))
    return (nested.select(F.explode(kept).alias("p"))
            .select(F.col("p.a.surface_form").alias("first_surface"),
                    F.col("p.b.surface_form").alias("second_surface"))
            .groupBy("first_surface", "second_surface")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def noun_runs(tokens: Column) -> Column:
    """array<string>: texts of maximal runs of two or more consecutive nouns."""
    flags = F.transform(tokens, lambda t: is_noun(t["part_of_speech"]))
    before = F.concat(F.array(F.lit(False)), F.slice(flags, 1, F.greatest(F.size(flags) - 1, F.lit(0))))
    after = F.concat(F.slice(flags, 2, F.greatest(F.size(flags), F.lit(1))), F.array(F.lit(False)))
    starts = F.filter(F.transform(F.zip_with(flags, before, lambda f, b: f & ~b),
                                  lambda s, i: F.when(s, i).otherwise(F.lit(-1))),
                      lambda i: i >= 0)
    ends = F.filter(F.transform(F.zip_with(flags, after, lambda f, a: f & ~a),
                                lambda e, i: F.when(e, i).otherwise(F.lit(-1))),
                    lambda i: i >= 0)
    spans = F.filter(F.zip_with(starts, ends, lambda s, e: F.struct(s.alias("s"), e.alias("e"))),
                     lambda r: r["e"] - r["s"] >= 1)
    return F.transform(spans, lambda r: F.array_join(
        F.transform(F.slice(tokens, r["s"] + 1, r["e"] - r["s"] + 1), lambda t: t["surface_form"]), ""))


def noun_phrases(nested: DataFrame, token_col: str = "token") -> DataFrame:
    """phrase, occurrences (runs), posts (distinct post_id)."""
    runs = nested.select("post_id", F.col(token_col).alias("__tokens")).select(
        "post_id", F.explode(noun_runs(F.col("__tokens"))).alias("phrase"))
    return runs.groupBy("phrase").agg(F.count(F.lit(1)).alias("occurrences"),
                                      F.countDistinct("post_id").alias("posts"))


def surfaces(tokens: Column) -> Column:
    return F.transform(tokens, lambda t: t["surface_form"])


def roundtrip_failures(nested: DataFrame, text_col: str, token_col: str) -> Column:
    """True where the tokens do not concatenate back to the text, or a surface
    is empty or NULL."""
    forms = surfaces(F.col(token_col))
    bad_piece = F.exists(forms, lambda s: s.isNull() | (F.length(s) == 0))
    return (F.array_join(forms, "") != F.col(text_col)) | bad_piece


def approx_distinct_lemmas_by_channel(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """channel, distinct_lemmas (HyperLogLog++ estimate); symbols left out."""
    return (with_lemma(tokens.where(~is_symbol(F.col("part_of_speech"))))
            .groupBy("channel")
            .agg(F.approx_count_distinct("lemma", rsd).cast("double").alias("distinct_lemmas")))


#: Lemmas that a sketch tracks: counts are off by less than a thousandth of all tokens.
TRACKED_LEMMAS = 10_000


def top_lemmas(tokens: DataFrame, top: int = 100) -> DataFrame:
    """lemma, occurrences: estimates for the ``top`` most frequent lemmas; symbols left out.

    One pass with a frequent-items sketch per task, of at most ``TRACKED_LEMMAS``
    lemmas however large the vocabulary is."""
    found = with_lemma(tokens.where(~is_symbol(F.col("part_of_speech")))).agg(
        F.expr(f"approx_top_k(lemma, {top}, {TRACKED_LEMMAS})").alias("found"))
    return found.select(F.explode("found").alias("f")).select(
        F.col("f.item").alias("lemma"), F.col("f.count").cast("double").alias("occurrences"))


QUANTILES = (0.5, 0.9, 0.99)


def token_count_quantiles(nested: DataFrame, token_col: str = "token",
                          quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """channel, q, tokens: approximate quantiles of tokens per row by channel
    (Greenwald-Khanna sketches, rank error at most 1/accuracy)."""
    counts = nested.select("channel", F.size(token_col).alias("n"))
    per_channel = counts.groupBy("channel").agg(
        F.percentile_approx("n", list(quantiles), accuracy).alias("values"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return per_channel.select(
        "channel", F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("v"))).alias("x")
    ).select("channel", F.col("x.q").alias("q"), F.col("x.v").cast("bigint").alias("tokens"))
