"""Languages of a text, as a mixture whose shares are fitted to it.

A character model of each language (the chance of a byte after the two before
it) gives every word a likelihood in each language. Expectation-maximisation
then finds the shares of the languages that make the text's words most likely.
Languages are added to a text one at a time, each only if the likelihood grows
by more than a penalty, so a few odd words don't make a text multilingual.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from morphspark.llm.frames import materialise, table

#: The prediction for texts without a letter.
UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")
#: Byte triples are counted by hash in a table of this many places; pairs have a place each.
TRIPLES = 1 << 18
#: Counts added to a triple, as a share of one: half of that of a byte picked from 64.
_SMOOTH, _ALPHABET = 0.5, 64
#: Bytes of text handled at a time.
_SLICE = 1 << 20
#: Gain in log likelihood that one more language must bring, for each unit of the logarithm of the words.
PENALTY = 3.0
#: Shares that change by less have settled.
_SETTLED = 1e-3

# Letters lose their case; digits, punctuation and white space only part words.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = [c if chr(c).isalpha() else 32 for c in bytes(range(128)).lower()]


def _chunks(text: bytes) -> Iterator[bytes]:
    """The text in stretches that end with a word where they can."""
    start = 0
    while len(text) - start > _SLICE:
        end = text.rfind(b" ", start, start + _SLICE) + 1 or start + _SLICE
        yield text[start:end]
        start = end
    yield text[start:]


class Letters:
    """Byte triples of some texts, and the words that they make up."""

    def __init__(self, texts: list[bytes]):
        data = _FOLD[np.frombuffer(b"  " + b" ".join(texts) + b" ", dtype=np.uint8)]
        keep = np.flatnonzero((data[2:] != 32) | (data[1:-1] != 32))   # each word with the gap after it
        a, b, c = (data[keep + k].astype(np.uint32) for k in range(3))
        # A word starts after a gap, whatever the word before was.
        first = b == 32
        a[first] = 32
        self.pairs = a << np.uint32(8) | b
        mixed = (self.pairs << np.uint32(8) | c) * np.uint32(0x9E3779B1)
        self.triples = mixed >> np.uint32(32 - 18)
        self.words = np.flatnonzero(first)
        # How many words each text has.
        starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.sizes = np.diff(np.searchsorted(keep[self.words], starts))


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of byte triples and pairs in each language; pairs have negative places."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts.setdefault(lang, []).extend(_chunks(text))
        for lang, parts in texts.items():
            total = counts.setdefault(lang, np.zeros(TRIPLES + 65536, dtype=np.int64))
            for start in range(0, len(parts), 1000):
                letters = Letters(parts[start:start + 1000])
                total[:TRIPLES] += np.bincount(letters.triples, minlength=TRIPLES)
                total[TRIPLES:] += np.bincount(letters.pairs, minlength=65536)
    for lang, total in counts.items():
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(places), pa.string()), pa.array(places.astype(np.int32)), pa.array(total[places])],
            ["lang", "place", "n"])


class LanguageModel:
    """Log likelihoods of byte triples: one row for each place, one column for each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        triples = np.log(counts[:TRIPLES] + _SMOOTH / _ALPHABET)
        pairs = np.log(counts[TRIPLES:] + _SMOOTH)
        self.triples, self.pairs = triples.astype(np.float32), pairs.astype(np.float32)

    def words(self, letters: Letters) -> np.ndarray:
        """Log likelihood of each word in each language."""
        if not len(letters.words):
            return np.zeros((0, len(self.languages)))
        each = self.triples[letters.triples] - self.pairs[letters.pairs]
        return np.add.reduceat(each, letters.words, axis=0, dtype=np.float64)

    def texts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihoods of all words, and each text's number of words. A long text comes alone."""
        if len(texts) > 1:
            letters = Letters(texts)
            return self.words(letters), letters.sizes
        words = np.concatenate([self.words(Letters([chunk])) for chunk in _chunks(texts[0])])
        return words, np.array([len(words)])


def fit_shares(words: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and its log likelihood with them.

    ``words`` has each word's log likelihoods, text after text; text t begins at
    ``first[t]`` and has a word at least. Steps of expectation and maximisation
    go on until no share changes any more.
    """
    sizes = np.diff(np.r_[first, len(words)])
    best = words.max(axis=1)
    chance = np.exp(words - best[:, None])
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    while True:
        joint = chance * np.repeat(shares, sizes, axis=0)
        total = joint.sum(axis=1)
        # Words that no allowed language explains beside the others keep out of the way.
        total = np.maximum(total, 1e-300)
        new = np.add.reduceat(joint / total[:, None], first, axis=0) / sizes[:, None]
        new = np.where(allowed, new, 0)
        new /= np.maximum(new.sum(axis=1, keepdims=True), 1e-300)
        if np.abs(new - shares).max(initial=0) < _SETTLED:
            return new, np.add.reduceat(np.log(total) + best, first)
        shares = new


def mixtures(words: np.ndarray, first: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Shares of the selected languages in each text, by penalised likelihood."""
    texts, languages = len(first), words.shape[1]
    sizes = np.diff(np.r_[first, len(words)])
    alone = np.add.reduceat(words, first, axis=0)
    shares = np.eye(languages)[alone.argmax(axis=1)]
    value = alone.max(axis=1)
    full, _ = fit_shares(words, first, np.ones((texts, languages), dtype=bool))
    open_texts = np.arange(texts)
    while languages > 1:
        # The language with the largest share in the full mixture among those not selected comes next.
        rest = np.where(shares[open_texts] > 0, 0, full[open_texts])
        open_texts = open_texts[rest.max(axis=1) > _SETTLED]
        if not len(open_texts):
            break
        rest = np.where(shares[open_texts] > 0, -1, full[open_texts])
        allowed = shares[open_texts] > 0
        allowed[np.arange(len(open_texts)), rest.argmax(axis=1)] = True
        some = np.repeat(np.isin(np.arange(texts), open_texts), sizes)
        starts = np.cumsum(np.r_[0, sizes[open_texts]])[:-1]
        new, likelihood = fit_shares(words[some], starts, allowed)
        better = likelihood - value[open_texts] > penalty * np.log(sizes[open_texts] + 1)
        open_texts = open_texts[better]
        shares[open_texts], value[open_texts] = new[better], likelihood[better]
    return shares


_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()),
                   ("languages", pa.list_(pa.string())), ("shares", pa.list_(pa.float64()))])
_NOTHING = {"lang_pred": UNDETERMINED, "score": 0.0, "languages": [], "shares": []}


def _predict(model):
    def predict(texts: pa.Array) -> pa.Array:
        known: LanguageModel = model.value
        out = [_NOTHING] * len(texts)
        if not known.languages:
            return pa.array(out, type=_TYPE)
        held, places, size = [], [], 0

        def flush() -> None:
            words, sizes = known.texts(held)
            filled = np.flatnonzero(sizes)
            if not len(filled):
                return
            shares = mixtures(words, (np.cumsum(sizes) - sizes)[filled])
            for at, row in zip(filled.tolist(), shares):
                order = np.argsort(-row, kind="stable")
                order = order[row[order] > 0]
                out[places[at]] = {"lang_pred": known.languages[order[0]], "score": float(min(row[order[0]], 1.0)),
                                   "languages": [known.languages[i] for i in order], "shares": row[order].tolist()}

        for i, text in enumerate(texts):
            text = text.as_py()
            if text and _LETTER.search(text):
                raw = text.encode()
                if held and size + len(raw) > _SLICE:
                    flush()
                    held, places, size = [], [], 0
                held.append(raw)
                places.append(i)
                size += len(raw)
        if held:
            flush()
        return pa.array(out, type=_TYPE)
    return F.arrow_udf(predict, "lang_pred string, score double, languages array<string>, shares array<double>")


def learn_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """A model of every language in ``lang_column``, from all texts that have one.

    The counts are added up by Spark; what reaches the driver is bounded by the
    number of languages and places.
    """
    rows = labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(lang_column).cast("string").alias("lang"), F.col(text_column).cast("binary").alias("text"))
    counted = (rows.mapInArrow(_count_letters, "lang string, place int, n long")
               .groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((TRIPLES + 65536, len(languages)))
    counts[counted["place"].to_numpy(dtype=np.int64), np.searchsorted(languages, counted["lang"])] = counted["n"]
    return LanguageModel(languages, counts)


def identify(model: LanguageModel, spark: SparkSession):
    """Column function: ``lang_pred, score, languages, shares`` of a text.

    ``score`` is the share of the text's words that are in ``lang_pred``, its
    main language; ``languages`` and ``shares`` hold all selected ones, largest
    first. A null text, one without a letter, and any text if nothing was learned
    give ``und`` and 0.
    """
    return _predict(spark.sparkContext.broadcast(model))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The languages of all documents; a quarter of them is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    found = identify(learn_languages(docs.where("not held_out")), spark)
    return docs.select("doc_id", "held_out", found("text").alias("p")).select("doc_id", "held_out", "p.*")
