"""What another release of the dictionary would change in the texts at hand."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morphspark.operators.tokenize import Mode, solved
from morphspark.sources.lexicon import CompiledLexicon, Lexicon

_PIECES = "array<struct<old_start: int, old_size: int, new_start: int, new_size: int>>"


def common_pieces(old: pa.Array, new: pa.Array) -> pa.Array:
    """Cut texts wherever both tokenizations have a token end.

    Each argument lists the token lengths of each text. A piece gives its first
    token and number of tokens on either side. Both sides of a text have the same
    length, so token ends can be compared over the whole batch at once.
    """
    ends = [np.cumsum(side.flatten().to_numpy().astype(np.int64)) for side in (old, new)]
    starts = [side.offsets.to_numpy() - side.offsets[0].as_py() for side in (old, new)]
    _, *last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
    text = np.searchsorted(starts[0], last[0], side="right") - 1
    fields = []
    for side, start in zip(last, starts):
        first = np.r_[0, side[:-1] + 1][:len(side)]
        fields += [first - start[text], side + 1 - first]
    names = ["old_start", "old_size", "new_start", "new_size"]
    pieces = pa.StructArray.from_arrays([pa.array(f.astype(np.int32)) for f in fields], names)
    offsets = np.r_[0, np.cumsum(np.bincount(text, minlength=len(old)))]
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pieces)


def _lengths(tokens: Column) -> Column:
    return F.transform(tokens, lambda t: F.length(t["surface_form"]))


def dictionary_changes(df: DataFrame, text_col: str, old: "Lexicon | CompiledLexicon",
                       new: "Lexicon | CompiledLexicon", id_col: str = "post_id") -> DataFrame:
    """old_tokens, new_tokens, occurrences, posts: each stretch of text that the
    two dictionaries cut or label differently in NORMAL mode.

    A stretch is as short as token ends that both share allow. ``occurrences``
    counts it over all rows, ``posts`` over distinct ids. Both dictionaries solve a
    text in the same task, and only stretches that differ are shuffled.
    """
    tokens = {"tokens": ("tokens", Mode.NORMAL)}
    rows = (df.where(F.col(text_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).hint("repartition"))
    differing = rows.select("id", solved(F.col("text"), old, tokens).alias("o"),
                            solved(F.col("text"), new, tokens).alias("n")).select(
        "id", F.col("o.tokens").alias("old"), F.col("n.tokens").alias("new")).where("old <> new")
    pieces = F.arrow_udf(common_pieces, _PIECES)(_lengths(F.col("old")), _lengths(F.col("new")))
    both = F.transform("pieces", lambda p: F.struct(
        F.slice("old", p["old_start"] + 1, p["old_size"]).alias("old_tokens"),
        F.slice("new", p["new_start"] + 1, p["new_size"]).alias("new_tokens")))
    return (differing.withColumn("pieces", pieces)
            .select("id", F.explode(F.filter(both, lambda p: p["old_tokens"] != p["new_tokens"])).alias("p"))
            .groupBy("p.old_tokens", "p.new_tokens", "id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("old_tokens", "new_tokens")
            .agg(F.sum("n").cast("bigint").alias("occurrences"), F.count("id").alias("posts")))
