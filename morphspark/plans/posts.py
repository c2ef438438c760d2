"""Jobs over a folder holding the ``ja_posts`` table and the four ``lex_*``
dictionary tables, each returning a DataFrame.

These are the reports a data team runs over tokenized posts: tokens in each
mode, the lattice steps on their own, vocabulary and unknown-word statistics,
trend counts, phrase and collocation candidates, and quality checks. Every
function reads whole tables; the tokenization is shared code, see
``morphspark.operators.tokenize``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morphspark.functions.text import code_point_chars, code_point_value
from morphspark.operators import segments as seg
from morphspark.operators.tokenize import Mode, explode_tokens, tokenize, tokenize_modes
from morphspark.plans import analytics as A
from morphspark.plans.labels import guess_labels
from morphspark.plans.masking import mask_names
from morphspark.session import written
from morphspark.sources.lexicon import CompiledLexicon, read_lexicon

POSTS = "ja_posts"
VERSION_KEY = ["post_id", "revision"]

_compiled_cache: dict = {}


def posts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{POSTS}.parquet")


def lexicon(spark: SparkSession, folder: str) -> CompiledLexicon:
    """The folder's dictionary, compiled once per Spark application."""
    key = (spark.sparkContext.applicationId, folder)
    if key not in _compiled_cache:
        _compiled_cache[key] = read_lexicon(spark, folder).compile()
    return _compiled_cache[key]


def post_tokens(spark: SparkSession, folder: str, mode: "str | Mode", keep: list[str]) -> DataFrame:
    """Flat tokens of every post row with non-NULL body: ``keep``, position, token fields."""
    nested = tokenize(posts(spark, folder), "body", lexicon(spark, folder), mode, "token", keep)
    return explode_tokens(nested, "token", keep)


def nested_post_tokens(spark: SparkSession, folder: str, mode: "str | Mode",
                       keep: list[str]) -> DataFrame:
    return tokenize(posts(spark, folder), "body", lexicon(spark, folder), mode, "token", keep)


# ---- tokens in each mode ---------------------------------------------------

def tokenize_normal(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every post body, NORMAL mode."""
    return post_tokens(spark, folder, Mode.NORMAL, VERSION_KEY)


def tokenize_search(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every post body, SEARCH mode (long compounds split)."""
    return post_tokens(spark, folder, Mode.SEARCH, VERSION_KEY)


def tokenize_extended(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token, EXTENDED mode (SEARCH, unknown words split into characters)."""
    return post_tokens(spark, folder, Mode.EXTENDED, VERSION_KEY)


# ---- lattice steps -----------------------------------------------------------

def split_segments(spark: SparkSession, folder: str) -> DataFrame:
    return seg.split_segments(posts(spark, folder), "body", VERSION_KEY)


def match_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return seg.segment_matches(posts(spark, folder), "body", VERSION_KEY, lexicon(spark, folder))


def unknown_words(spark: SparkSession, folder: str) -> DataFrame:
    return seg.segment_unknown_words(posts(spark, folder), "body", VERSION_KEY,
                                     lexicon(spark, folder))


def best_path(spark: SparkSession, folder: str) -> DataFrame:
    return seg.segment_best_paths(posts(spark, folder), "body", VERSION_KEY, lexicon(spark, folder))


# ---- vocabulary and unknown words ------------------------------------------------

def lemma_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return A.lemma_frequency(post_tokens(spark, folder, Mode.NORMAL, ["post_id"]))


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    return A.inverted_index(post_tokens(spark, folder, Mode.SEARCH, ["post_id"]))


def latest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """post_id, revision, body of each post's latest revision, if it has a body."""
    return A.latest_versions(posts(spark, folder).select("post_id", "revision", "body"))


def tfidf_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    latest = latest_posts(spark, folder)
    corpus_size = latest.count()
    nested = tokenize(latest, "body", lexicon(spark, folder), Mode.NORMAL, "token", ["post_id"])
    return A.tfidf_top_terms(explode_tokens(nested, "token", ["post_id"]), corpus_size)


def unknown_word_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return A.unknown_word_inventory(post_tokens(spark, folder, Mode.NORMAL, ["post_id"]))


def unknown_rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return A.unknown_rate_by_channel(post_tokens(spark, folder, Mode.NORMAL, ["channel"]))


def pos_distribution_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return A.pos_distribution_by_channel(post_tokens(spark, folder, Mode.NORMAL, ["channel"]))


def author_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    return A.author_top_terms(post_tokens(spark, folder, Mode.NORMAL, ["author_id"]))


def hourly_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.hourly_term_counts(post_tokens(spark, folder, Mode.NORMAL, ["posted_at"]))


def surface_bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.surface_bigram_counts(nested_post_tokens(spark, folder, Mode.NORMAL, []))


def noun_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return A.noun_phrases(nested_post_tokens(spark, folder, Mode.NORMAL, ["post_id"]))


def approx_distinct_lemmas_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_lemmas_by_channel(post_tokens(spark, folder, Mode.NORMAL, ["channel"]))


def approx_top_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_lemmas(post_tokens(spark, folder, Mode.NORMAL, []))


def approx_token_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.token_count_quantiles(nested_post_tokens(spark, folder, Mode.NORMAL, ["channel"]))


# ---- trends, readings and spellings ----------------------------------------------

def daily_rising_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's ten fastest rising nouns against the week before."""
    return A.daily_rising_terms(post_tokens(spark, folder, Mode.NORMAL, ["posted_at"]))


def reading_index(spark: SparkSession, folder: str) -> DataFrame:
    """Posts by the katakana reading of their dictionary words."""
    words = spark.read.parquet(f"{folder}/lex_words.parquet").select(
        "entry_id", F.col("pos1").alias("part_of_speech"), "reading")
    return A.reading_index(seg.chosen_entries(posts(spark, folder), "body", ["post_id"], lexicon(spark, folder),
                                              Mode.SEARCH), words)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words that posts write in several ways."""
    return A.spelling_variants(post_tokens(spark, folder, Mode.NORMAL, []))


def sentence_lengths_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """How long the segments of each channel's posts are."""
    return A.segment_lengths(seg.split_segments(posts(spark, folder), "body", ["channel"]))


# ---- posts to share, and missing channels ------------------------------------------

def mask_person_names(spark: SparkSession, folder: str) -> DataFrame:
    """A copy of the posts, written to a table of its own, with people's names masked."""
    rows = posts(spark, folder).select(*VERSION_KEY, "channel", "posted_at", "title", "body")
    return written(mask_names(rows, ["title", "body"], lexicon(spark, folder)), "masked-posts")


def guess_missing_channels(spark: SparkSession, folder: str) -> DataFrame:
    """The likeliest channel of each post version that lacks one."""
    return guess_labels(posts(spark, folder), "body", "channel", VERSION_KEY, lexicon(spark, folder))


# ---- checks across modes -------------------------------------------------------

def mode_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Versions whose SEARCH surfaces differ from their NORMAL surfaces."""
    versions = posts(spark, folder).where(F.col("body").isNotNull()).dropDuplicates(VERSION_KEY)
    both = tokenize_modes(versions, "body", lexicon(spark, folder),
                          {"normal": Mode.NORMAL, "search": Mode.SEARCH}, VERSION_KEY)
    return both.where(A.surfaces(F.col("normal")) != A.surfaces(F.col("search"))).select(
        *VERSION_KEY, F.size("normal").cast("bigint").alias("normal_tokens"),
        F.size("search").cast("bigint").alias("search_tokens"))


def token_roundtrip_check(spark: SparkSession, folder: str) -> DataFrame:
    """(mode, post_id, revision) of every row whose tokens do not give back its body."""
    rows = posts(spark, folder).select(*VERSION_KEY, "body")
    modes = {"normal": Mode.NORMAL, "search": Mode.SEARCH, "extended": Mode.EXTENDED}
    all_modes = tokenize_modes(rows, "body", lexicon(spark, folder), modes, VERSION_KEY + ["body"])
    checks = F.array(*[F.struct(F.lit(m.value).alias("mode"),
                                A.roundtrip_failures(all_modes, "body", name).alias("failed"))
                       for name, m in modes.items()])
    return (all_modes.select(*VERSION_KEY, F.explode(checks).alias("c"))
            .where(F.col("c.failed")).select(F.col("c.mode").alias("mode"), *VERSION_KEY))


# ---- corpus and dictionary profiles -------------------------------------------------

def char_class_profile(spark: SparkSession, folder: str) -> DataFrame:
    """code_point, char_class, occurrences over all non-NULL bodies."""
    lex = lexicon(spark, folder)
    code_points = (posts(spark, folder).where(F.col("body").isNotNull())
                   .select(F.explode(code_point_chars(F.col("body"))).alias("ch"))
                   .select(code_point_value(F.col("ch")).alias("code_point")))
    counts = code_points.groupBy("code_point").agg(F.count(F.lit(1)).alias("occurrences"))
    names = F.array(*[F.lit(n) for n in lex.class_names])
    return counts.select(F.col("code_point").cast("int").alias("code_point"),
                         F.element_at(names, lex.class_code(F.col("code_point")) + 1).alias("char_class"),
                         "occurrences")


def lexicon_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Word-list entries equal in every field but entry_id."""
    words = spark.read.parquet(f"{folder}/lex_words.parquet")
    fields = [c for c in words.columns if c != "entry_id"]
    return (words.groupBy(*fields)
            .agg(F.min("entry_id").alias("first_entry_id"), F.count(F.lit(1)).alias("entries"))
            .where(F.col("entries") >= 2)
            .select("first_entry_id", "entries", "surface"))


# ---- reference SQL -------------------------------------------------------------------

def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect, tables as views under their names) that
    states what a query returns, for the queries plain SQL can express."""
    import importlib.resources
    return importlib.resources.files("morphspark.plans").joinpath(f"{name}.sql").read_text("utf-8")


REFERENCE_SQL = {
    "split_segments": "post_segments",
    "match_lexicon": "dictionary_matches",
    "char_class_profile": "code_point_profile",
    "lexicon_duplicates": "repeated_dictionary_entries",
}
