"""Phrase collocations: runs of words that occur together more often than apart.

Frequent phrases are found in two passes over the texts. The first deals
fingerprints of all phrases into parts by their leading bits and keeps a
Misra-Gries summary of each part. A summary loses fewer than the threshold from
any count, so every frequent phrase survives. The second pass counts the
survivors exactly, by their words. All scores come from these exact counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from morphspark.llm.fingerprints import mix, span_hashes
from morphspark.llm.frames import materialise, table

#: Words of the longest phrases.
LONGEST = 4
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAPS = _BREAKS.copy()
_GAPS[list(b" \t")] = True
#: Words whose fingerprints are computed at a time.
_SLICE = 1 << 16
#: Fingerprints that a task gathers before it passes their counts on.
_GATHERED = 1 << 21
#: Bytes of text for each part, and the most parts, as a power of two.
_PART_BYTES, _MOST_PARTS = 8 << 20, 17
#: Leading bits of a fingerprint that say whether it survived. The bitmap takes 2 ** 28 bits, or 32 MB, at any size.
_BITMAP = 28


class Words:
    """The words of some texts, end to end, with A-Z lower-cased."""

    def __init__(self, texts: list[bytes]):
        self.raw = b"\n".join(texts).lower()
        data = np.frombuffer(self.raw, dtype=np.uint8)
        edges = np.flatnonzero(np.diff(_GAPS[data], prepend=True, append=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.pieces = np.searchsorted(np.flatnonzero(_BREAKS[data]), self.starts)
        self.hashes = np.zeros(len(self.starts), dtype=np.uint64)
        for i in range(0, len(self.starts), _SLICE):
            starts, ends = self.starts[i:i + _SLICE], self.ends[i:i + _SLICE]
            self.hashes[i:i + _SLICE] = span_hashes(data[starts[0]:ends[-1]], starts - starts[0], ends - starts[0])

    def phrases(self, lang: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: first words and fingerprints of all phrases inside one piece."""
        total = np.full(len(self.hashes), crc32(lang.encode()), dtype=np.uint64)
        for size in range(1, LONGEST + 1):
            last = self.hashes[size - 1:]
            total = total[:len(last)] * np.uint64(0xD6E8FEB86659FD93) + last
            inside = np.flatnonzero(self.pieces[:len(last)] == self.pieces[size - 1:])
            yield size, inside, mix(total[inside] + np.uint64(size))

    def text(self, first: int, size: int) -> str:
        """A phrase, its words set apart by single spaces."""
        return b" ".join(self.raw[self.starts[first]:self.ends[first + size - 1]].split()).decode("utf-8", "replace")


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    texts = defaultdict(list)
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        texts[lang].append(text)
    for lang, group in texts.items():
        yield lang, Words(group)


def _deal_phrases(power: int):
    """Counts of fingerprints, dealt to ``2 ** power`` parts; a key is what follows the part's bits."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(gathered) >> np.uint64(32 - power), return_counts=True)
            gathered.clear()
            parts, first = np.unique(found >> np.uint64(32), return_index=True)
            bounds = [*first.tolist(), len(found)]
            keys, counts = found.astype(np.uint32), counts.astype(np.uint32)
            cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], type=pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), cut(keys), cut(counts)],
                                              ["part", "keys", "counts"])

        for batch in batches:
            for lang, words in _by_language(batch):
                for _, _, found in words.phrases(lang):
                    gathered.append(found)
                    if sum(map(len, gathered)) >= _GATHERED:
                        yield flush()
        if gathered:
            yield flush()
    return deal


class Summary:
    """A Misra-Gries summary that takes counts of many keys at once.

    Counts are too low by ``lost`` at most, which stays below the threshold:
    with more counters than the mass divided by the threshold it can't reach it,
    and where a part has more mass than expected, the number of counters grows.
    """

    def __init__(self, counters: int, threshold: int):
        self.counters, self.threshold, self.lost = max(1, counters), threshold, 0
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts.astype(np.int64)))
        self.size += len(keys)
        if self.size > 4 * self.counters + _SLICE:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys held, in order, and their counts."""
        keys, counts = (np.concatenate(x) for x in zip(*self.waiting))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        keys, counts = keys[first], np.add.reduceat(counts[order], first) if len(first) else counts
        while len(keys) > self.counters:
            at = len(keys) - self.counters - 1
            least = int(np.partition(counts, at)[at])
            if self.lost + least >= self.threshold:
                self.counters *= 2
                continue
            self.lost += least
            keys, counts = keys[counts > least], counts[counts > least] - least
        self.waiting, self.size = [(keys, counts)], len(keys)
        return keys, counts

    def frequent(self) -> np.ndarray:
        """Keys that may have reached the threshold."""
        keys, counts = self.merge()
        return keys[counts + self.lost >= self.threshold]


def _summarise(power: int, counters: int, threshold: int):
    """The bitmap of each part's survivors; rows come in order of parts."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = -1, None

        def close() -> pa.RecordBatch:
            bits = np.zeros(1 << (_BITMAP - power), dtype=bool)
            bits[summary.frequent() >> np.uint32(32 - _BITMAP + power)] = True
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()])],
                ["part", "bits"])

        for batch in batches:
            for at, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if at != part:
                    if summary:
                        yield close()
                    part, summary = at, Summary(counters, threshold)
                summary.add(np.frombuffer(keys, np.uint32), np.frombuffer(counts, np.uint32))
        if summary:
            yield close()
    return summarise


def _count_survivors(bitmap):
    """Exact counts of surviving phrases; the empty phrase counts all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for batch in batches:
            for lang, words in _by_language(batch):
                phrases, sizes, counts = [""], [0], [len(words.starts)]
                for size, first, found in words.phrases(lang):
                    place = found >> np.uint64(64 - _BITMAP)
                    held = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    _, at, n = np.unique(found[held], return_index=True, return_counts=True)
                    phrases += [words.text(i, size) for i in first[held][at].tolist()]
                    sizes += [size] * len(at)
                    counts += n.tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()),
                     pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())], ["lang", "phrase", "size", "n"])
    return count


def frequent_phrases(texts: DataFrame, threshold: int) -> DataFrame:
    """``lang, phrase, size, n`` of all phrases of 1 to ``LONGEST`` words found ``threshold`` times or more.

    ``texts`` has ``lang`` and ``text``. One more row for each language, with an
    empty phrase of size 0, holds its number of words.
    """
    spark = texts.sparkSession
    texts = texts.select("lang", F.col("text").cast("binary").alias("text"))
    volume = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    power = min(_MOST_PARTS, max(5, (volume // _PART_BYTES).bit_length()))
    # A word and the gap after it take two bytes at least, and begin one phrase of each length.
    counters = int(volume / 2 * LONGEST / 2 ** power / threshold) + 1
    dealt = texts.mapInArrow(_deal_phrases(power), "part int, keys binary, counts binary")
    found = (dealt.repartition("part").sortWithinPartitions("part")
             .mapInArrow(_summarise(power, counters, threshold), "part int, bits binary").collect())
    bitmap = np.zeros(1 << (_BITMAP - 3), dtype=np.uint8)
    size = len(bitmap) >> power
    for row in found:
        bitmap[row["part"] * size:(row["part"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    counted = texts.mapInArrow(_count_survivors(spark.sparkContext.broadcast(bitmap)),
                               "lang string, phrase string, size int, n long")
    return (counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= threshold) | (F.col("size") == 0)))


def _exact(count: Column) -> Column:
    """A count whose products don't overflow."""
    return count.cast("decimal(20,0)")


def _part(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(frequent: DataFrame, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The best ``top`` phrases of each language, from exact counts of all frequent ones.

    A phrase cut in two scores twice its count ``a`` over the sum of the counts
    of both parts, in millionths; its weakest cut counts, ``l`` and ``r`` being
    that cut's counts. A phrase goes if ``covered_percent`` hundredths of it lie
    in one longer frequent phrase.
    """
    whole = frequent.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = whole.select("lang", "phrase", F.col("n").alias("a"), "words", "size",
                        F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    counts = frequent.where("size > 0")
    for name, part in (("l", _part(F.col("words"), F.lit(1), F.col("k"))),
                       ("r", _part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")))):
        counts_of = counts.select(F.col("lang").alias("__lang"), F.col("phrase").alias("__part"),
                                  F.col("n").alias(name))
        cuts = cuts.join(counts_of, (F.col("lang") == F.col("__lang")) & (part == F.col("__part"))).drop(
            "__lang", "__part")
    score = F.call_function("div", F.lit(2_000_000).cast("decimal(8,0)") * _exact(F.col("a")),
                            _exact(F.col("l")) + _exact(F.col("r")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = whole.where("size > 2").select(
        "lang", "words", "n", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    longer = longer.select("lang", "words", "n", "length", F.explode(
        F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    covers = longer.groupBy(F.col("lang").alias("__lang"),
                            _part(F.col("words"), F.col("start"), F.col("length")).alias("__part")).agg(
        F.max("n").alias("most"))
    covered = _exact(F.col("most")) * 100 >= _exact(F.col("a")) * covered_percent
    kept = (scored.join(covers, (F.col("lang") == F.col("__lang")) & (F.col("phrase") == F.col("__part")), "left")
            .where(~F.coalesce(covered, F.lit(False))))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = frequent.where("size = 0").select(F.col("lang").alias("__of"), F.col("n").alias("n"))
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, F.col("lang") == F.col("__of")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_phrases(docs: DataFrame, threshold: int = 30, top: int = 2000, covered_percent: int = 80,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are compared with A-Z lower-cased, and no phrase crosses one of
    ``.,;:!?`` or a line's end. A null text counts as empty, a null language as
    ``und``. Repeated rows count again. Languages without a frequent phrase have
    no rows. ``n`` is the language's number of words.
    """
    texts = docs.where(F.col(text_column).isNotNull()).select(
        F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    return collocations(materialise(frequent_phrases(texts, threshold), "frequent-phrases"), top, covered_percent)


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of all documents."""
    return mine_phrases(table(spark, folder, "documents"))
