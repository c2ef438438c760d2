"""Tokenization of a text column in NORMAL, SEARCH or EXTENDED mode.

Rows with NULL text are dropped and the text is cast to string. The rows are then
dealt evenly to the tasks, whatever the files' sizes, and each task solves its own
(see ``batches``). A row's tokens depend only on its text, so nothing is grouped or
joined, and a text that many rows share burdens no single task.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morphspark.operators.batches import WordArrays, solve_batch
from morphspark.sources.lexicon import CompiledLexicon, Lexicon

TOKEN_FIELDS = "surface_form string, part_of_speech string, base_form string"
TOKEN_TYPE = f"struct<{TOKEN_FIELDS}>"
TOKENS_TYPE = f"array<{TOKEN_TYPE}>"


class Mode(str, Enum):
    NORMAL = "NORMAL"
    SEARCH = "SEARCH"
    EXTENDED = "EXTENDED"

    @classmethod
    def parse(cls, value: "str | Mode | None") -> "Mode":
        """Mode names ignore letter case; None means NORMAL."""
        if value is None:
            return cls.NORMAL
        if isinstance(value, Mode):
            return value
        try:
            return cls(str(value).upper())
        except ValueError:
            raise ValueError(f"unknown tokenizer mode {value!r}; expected NORMAL, SEARCH or "
                             "EXTENDED") from None


def _compiled(lexicon: "Lexicon | CompiledLexicon") -> CompiledLexicon:
    return lexicon.compile() if isinstance(lexicon, Lexicon) else lexicon


def text_key(text: Column) -> Column:
    """A 32-byte key of a string (SHA-256), used to group and join on text."""
    return F.unhex(F.sha2(text, 256))


def distinct_texts(df: DataFrame, text: Column) -> DataFrame:
    """th, text: one row per distinct non-NULL text, hash-partitioned by ``th``."""
    # The NULL filter on the key matches the one the optimizer infers for the
    # lattice's join, so both uses of the texts plan alike and share one shuffle.
    return (df.select(text.cast("string").alias("text")).where(F.col("text").isNotNull())
            .select(text_key(F.col("text")).alias("th"), "text").where(F.col("th").isNotNull())
            .groupBy("th").agg(F.first("text").alias("text")))


def _mode_list(modes) -> list[Mode]:
    if isinstance(modes, (str, Mode)) or modes is None:
        modes = [modes]
    out: list[Mode] = []
    for m in modes:
        m = Mode.parse(m)
        if m not in out:
            out.append(m)
    return out


_SOLVED_TYPES = {"tokens": TOKENS_TYPE, "segments": "array<struct<path_cost bigint, tokens bigint>>",
                 "entries": "array<bigint>"}


def solved(text: Column, lexicon: "Lexicon | CompiledLexicon", wanted: "dict[str, tuple[str, Mode]]") -> Column:
    """A struct of what ``wanted`` names for a text: field name -> (what, mode).

    ``tokens`` are the tokens in order; ``segments`` the path cost and number of
    tokens of each segment; ``entries`` the entry ids of the dictionary words chosen.
    The lattice is built once, and the path search runs once for NORMAL costs and
    once for those that SEARCH and EXTENDED share. NULL text gives empty arrays."""
    lex = _compiled(lexicon)
    words, matrix = lex.word_arrays, lex.matrix
    plain = {name: (what, mode.value) for name, (what, mode) in wanted.items()}
    fields = ", ".join(f"`{name}` {_SOLVED_TYPES[what]}" for name, (what, _) in wanted.items())

    def solve(texts):
        return solve_batch(texts, WordArrays(**words.value), matrix.value, plain)
    # Said to be nondeterministic so that the optimizer never copies the search
    # into a filter (as it does for an exploded column), where it would run again.
    return F.arrow_udf(solve, f"struct<{fields}>").asNondeterministic()(text.cast("string"))


def solve_rows(df: DataFrame, text_col: str, keep: list[str], lexicon: "Lexicon | CompiledLexicon",
               wanted: "dict[str, tuple[str, Mode]]") -> DataFrame:
    """``keep`` and ``__solved`` (see ``solved``) for the rows with non-NULL text."""
    rows = df.where(F.col(text_col).isNotNull()).select(
        *[F.col(c) for c in keep], F.col(text_col).cast("string").alias("__text")).hint("repartition")
    return rows.select(*[F.col(c) for c in keep], solved(F.col("__text"), lexicon, wanted).alias("__solved"))


def tokens_column(mode: "str | Mode") -> str:
    return f"tokens_{Mode.parse(mode).value.lower()}"


def tokens_per_text(texts: DataFrame, lexicon: "Lexicon | CompiledLexicon",
                    modes=Mode.NORMAL) -> DataFrame:
    """th and ``tokens_<mode>`` per requested mode, for ``distinct_texts``."""
    names = {tokens_column(m): ("tokens", m) for m in _mode_list(modes)}
    return texts.select("th", solved(F.col("text"), lexicon, names).alias("__solved")).select("th", "__solved.*")


def tokenize(df: DataFrame, text_col: str, lexicon: "Lexicon | CompiledLexicon",
             mode: "str | Mode" = Mode.NORMAL, output_col: str = "token",
             keep: "list[str] | None" = None) -> DataFrame:
    """Rows of ``df`` with non-NULL ``text_col``, each with ``output_col``: its
    tokens in order as array<struct<surface_form, part_of_speech, base_form>>.

    ``keep`` names the columns to carry (default: all of ``df``). Non-string
    text is cast to string first; empty text gives an empty array. Rows with
    NULL text are dropped.
    """
    mode = Mode.parse(mode)
    return tokenize_modes(df, text_col, lexicon, {output_col: mode}, keep)


def tokenize_modes(df: DataFrame, text_col: str, lexicon: "Lexicon | CompiledLexicon",
                   outputs: "dict[str, str | Mode]", keep: "list[str] | None" = None) -> DataFrame:
    """As ``tokenize``, with one output column per entry of ``outputs``
    (column name -> mode), all solved from one lattice per text."""
    modes = _mode_list(list(outputs.values()))
    keep = list(df.columns) if keep is None else list(keep)
    found = solve_rows(df, text_col, keep, lexicon, {tokens_column(m): ("tokens", m) for m in modes})
    return found.select(*[F.col(c) for c in keep], *[
        F.col("__solved")[tokens_column(m)].alias(name) for name, m in outputs.items()])


def explode_tokens(df: DataFrame, token_col: str, keep: list[str]) -> DataFrame:
    """One row per token: ``keep`` columns, position (bigint, from 0) and the
    token's three fields."""
    return df.select(*keep, F.posexplode(token_col).alias("position", "t")).select(
        *keep, F.col("position").cast("bigint").alias("position"),
        F.col("t.surface_form").alias("surface_form"),
        F.col("t.part_of_speech").alias("part_of_speech"),
        F.col("t.base_form").alias("base_form"))
