"""Line-first cleaning of documents.

Each line is judged on its own: by its punctuation and symbols, as a navigation
bar, as boilerplate, or as one word said over and over. Failing lines are
removed, and a document that loses too much of its text is rejected. Document
statistics that reject plain failures come from the same pass over the text.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from morphspark.llm.frames import table

SYMBOLS = "#*$%&|<>"
#: Share of its characters that a document may lose to line rules.
MAX_LOST = 0.4
_SEPARATORS = {b"|", "»".encode(), "•".encode(), "·".encode(), b">", b"/"}
_BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|"
    r"enable javascript|skip to (?:main )?content|powered by|click here|sign up for", re.I)
_BOILERPLATE_WORDS = 20

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_RESULT = pa.struct([(n, pa.int64()) for n in _COUNTS] + [
    ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("lost", pa.float64())])
_RESULT_TYPE = (", ".join(f"{n} long" for n in _COUNTS)
                + ", base_failed boolean, kept boolean, lost double")


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a run of ``width`` words found twice or more."""
    runs = list(zip(*(words[k:] for k in range(width))))
    if len(set(runs)) == len(runs):
        return 0
    seen, covered, end = Counter(runs), 0, 0
    for start, run in enumerate(runs):
        if seen[run] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def line_fails(line: str) -> bool:
    """Whether a line is navigation, boilerplate, shouting, symbols or one repeated word."""
    words = line.encode("utf-8", "surrogatepass").split()
    if not words:
        return False
    size = sum(map(len, words))
    if sum(map(line.count, SYMBOLS)) > 0.1 * size and size >= 10:
        return True
    if len(words) >= 5 and sum(w in _SEPARATORS for w in words) > 0.2 * len(words):
        return True
    if len(words) <= _BOILERPLATE_WORDS and _BOILERPLATE.search(line):
        return True
    if len(words) >= 10 and sum(map(bytes.__eq__, words, words[1:])) > 0.3 * len(words):
        return True
    return (size >= 20 and line.count("!") > 0.05 * size
            and line.upper() == line and line.lower() != line)


def clean(text: str) -> tuple[str, float]:
    """The text without failing lines, and the share of its characters that went."""
    lines = text.split("\n")
    verdicts = {line: line_fails(line) for line in set(lines)}
    if not any(verdicts.values()):
        return text, 0.0
    kept = "\n".join(line for line in lines if not verdicts[line])
    return kept, 1 - len(kept) / len(text)


def measure(text: str | None) -> dict:
    """Statistics and verdict of one document."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    repeats = repeated_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    lost = clean(text)[1]
    return {"n_words": len(words),
            "word_chars": len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")),
            "n_symbols": sum(map(text.count, SYMBOLS)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": repeats,
            "base_failed": failed, "kept": not failed and lost <= MAX_LOST, "lost": lost}


def _measured(texts: pa.Array) -> pa.Array:
    return pa.array((measure(t.as_py()) for t in texts), type=_RESULT)


def _cleaned(texts: pa.Array) -> pa.Array:
    return pa.array((clean(t.as_py() or "")[0] for t in texts), type=pa.string())


def quality_rules(docs: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Statistics and verdict of every document, one row per input row.

    A null text counts as empty and fails, as does any with fewer than ten
    words. ``lost`` is the share of characters in failing lines.
    """
    judged = F.arrow_udf(_measured, _RESULT_TYPE)
    rows = docs.select(F.col(id_column).alias("doc_id"), judged(F.col(text_column)).alias("m"))
    return rows.select("doc_id", "m.*")


def clean_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Passing documents with their failing lines removed; other columns stay."""
    judged = docs.withColumn("__judged", F.arrow_udf(_measured, _RESULT_TYPE)(F.col(text_column)))
    return (judged.where("__judged.kept").drop("__judged")
            .withColumn(text_column, F.arrow_udf(_cleaned, "string")(F.col(text_column))))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdicts of the whole corpus."""
    return quality_rules(table(spark, folder, "documents"))
