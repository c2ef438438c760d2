"""Copies of texts in which people's names are masked, for sharing outside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morphspark.operators.tokenize import Mode, solved
from morphspark.sources.lexicon import CompiledLexicon, Lexicon

PERSON_NAME_POS = "名詞,固有名詞,人名,"   # how the part of speech of people's names begins
MASK = "〔人名〕"


def _is_name(token: Column) -> Column:
    return token["part_of_speech"].startswith(PERSON_NAME_POS)


def mask_names(df: DataFrame, text_cols: list[str], lexicon: "Lexicon | CompiledLexicon",
               count_col: str = "names") -> DataFrame:
    """``df`` with each person's name in its text columns replaced by ``MASK``,
    and ``count_col``: how many were replaced in the row.

    A name is a NORMAL-mode token that the dictionary labels so; the same
    characters inside a longer word stay. Everything else is kept as written, and
    a NULL text stays NULL. Rows are masked where they are, without a join.
    """
    tokens = {c: F.col(f"__solved{i}.tokens") for i, c in enumerate(text_cols)}
    rows = df.hint("repartition").select("*", *[
        solved(F.col(c), lexicon, {"tokens": ("tokens", Mode.NORMAL)}).alias(f"__solved{i}")
        for i, c in enumerate(text_cols)])

    def masked(name: str) -> Column:
        shared = F.transform(tokens[name], lambda t: F.when(_is_name(t), MASK).otherwise(t["surface_form"]))
        return F.when(F.exists(tokens[name], _is_name), F.array_join(shared, "")).otherwise(F.col(name)).alias(name)
    count = sum((F.size(F.filter(t, _is_name)) for t in tokens.values()), F.lit(0))
    return rows.select(*[masked(c) if c in tokens else c for c in df.columns], count.cast("bigint").alias(count_col))
