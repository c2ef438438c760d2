"""Fill in missing labels of texts, guessed from their words by naive Bayes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morphspark.functions.text import lemma
from morphspark.operators.tokenize import Mode, tokenize
from morphspark.plans.analytics import is_symbol
from morphspark.session import written
from morphspark.sources.lexicon import CompiledLexicon, Lexicon


def clean_label(label: Column) -> Column:
    """A label without white space at its ends, in lower case; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(label, r"(?U)^\s+|\s+$", "")), F.lit(""))


def guess_labels(df: DataFrame, text_col: str, label_col: str, key: list[str],
                 lexicon: "Lexicon | CompiledLexicon") -> DataFrame:
    """``key``, ``label_col``, probability: the likeliest label of each row without one.

    Rows that have a label and a text train a multinomial model with one added to
    each count; its words are the lemmas of NORMAL-mode tokens other than symbols.
    Words that no training row has are skipped. Equal scores go to the label that
    comes first by code point. Of rows that share a key, the one with the smallest
    text counts. Without training rows there are no guesses.

    Word counts stay in Spark. One row for each label reaches the Spark driver, so
    labels should be categories, not free text.
    """
    words = F.transform(F.filter("__token", lambda t: ~is_symbol(t["part_of_speech"])),
                        lambda t: lemma(t["base_form"], t["surface_form"]))
    rows = df.select(*key, F.col(text_col).alias("__text"), clean_label(F.col(label_col)).alias("__label"))
    known = rows.where("__label is not null")
    unknown = rows.where("__label is null and __text is not null").groupBy(*key).agg(F.min("__text").alias("__text"))
    both = known.select("__label", "__text").unionByName(unknown, allowMissingColumns=True)
    rows = written(tokenize(both, "__text", lexicon, Mode.NORMAL, "__token", [*key, "__label"])
                   .select(*key, "__label", words.alias("__words")), "labelled-words")
    training = rows.where("__label is not null")
    labels = sorted(training.groupBy("__label").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.size("__words")).alias("words"))
                    .collect(), key=lambda r: r["__label"])
    open_rows = rows.where("__label is null").drop("__label")
    if not labels:
        return open_rows.limit(0).selectExpr(*key, f"cast(null as string) as `{label_col}`",
                                             "cast(null as double) as probability")
    counts = written(training.select("__label", F.explode("__words").alias("__word")).groupBy("__word").agg(
        *[F.count_if(F.col("__label") == r["__label"]).alias(f"__n{i}") for i, r in enumerate(labels)]), "word-labels")
    distinct, total = counts.count(), sum(r["rows"] for r in labels)
    found = (open_rows.select(*key, F.explode("__words").alias("__word")).groupBy(*key, "__word")
             .agg(F.count(F.lit(1)).alias("__times")).join(counts, "__word").groupBy(*key)
             .agg(F.sum("__times").alias("__known"),
                  *[F.sum(F.col("__times") * F.log(F.col(f"__n{i}") + 1.0)).alias(f"__s{i}") for i in range(len(labels))]))
    zero = F.lit(0.0)
    scores = [F.struct((F.lit(math.log(r["rows"] / total)) + F.coalesce(f"__s{i}", zero)
                        - F.coalesce("__known", zero) * math.log(max(r["words"] + distinct, 1))).alias("score"),
                       F.lit(-i).alias("order"), F.lit(r["__label"]).alias("label")) for i, r in enumerate(labels)]
    scored = (open_rows.select(*key).join(found, key, "left").select(*key, F.array(*scores).alias("__scores"))
              .withColumn("__best", F.array_max("__scores")))
    # Differences to the best score keep the exponentials in range.
    chances = F.aggregate("__scores", zero, lambda sum_, s: sum_ + F.exp(s["score"] - F.col("__best.score")))
    return scored.withColumn("probability", 1 / chances).selectExpr(*key, f"__best.label as `{label_col}`", "probability")
