"""Perplexity by class-based bigrams over Brown clusters.

Exchange clustering assigns words to classes so that the classes of neighbouring
words predict each other best. A text's probability is then the product, over
its words, of the chance of the word's class after the class before it and the
chance of the word within its class; both are smoothed.

The most frequent words are clustered first, together with groups of word
endings. From there every other training word moves to the class that suits its
own neighbours best; all move at once, the class pairs are counted again, and so
on while that helps. Words that training has not seen take the class of their
ending. Counts cover all training text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from morphspark.llm.frames import discard, materialise, table
from morphspark.session import new_work_dir
from morphspark.sources.tables import remove_path

#: Stands for the end of a text. It holds a space, so it is no word.
END = b" "
#: Words whose counts every task holds; those of others are joined in.
HELD_WORDS = 150_000
#: Units of clustering: the most frequent words, then groups of word endings.
WORD_UNITS, ENDING_UNITS = 800, 224
UNITS = WORD_UNITS + ENDING_UNITS
CLASSES = 48
#: Growth of the likelihood that is worth another round in which the other words move.
_LEAST_GROWTH = 0.002
#: Weight of a class's overall share in its transitions, in counts.
_PRIOR = 20.0
#: Tokens, or rows of counts, that a task sums up at a time.
_SUMMED = 1 << 20
#: Ids of words: classes stand for the most frequent words, then come places of held words, then hashes.
_HASHED = 1 << 61
#: Codes of a word's neighbours by class: after it; before it, from the most frequent words and from
#: others. The last ones give the word's own class.
_BEFORE, _BEFORE_OTHER, _OWN = CLASSES, 2 * CLASSES, 3 * CLASSES


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, with A-Z lower-cased, and the number of words in each text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = split.flatten().cast(pa.binary())
    # White space at either end of a text leaves an empty string there.
    whole = pc.greater(pc.binary_length(words), 0)
    text = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    return words.filter(whole), np.bincount(text[whole.to_numpy(zero_copy_only=False)], minlength=len(texts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = words_of(batch.column(0))[0].value_counts()
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([counts.field(0), pa.array([END])]),
             pa.concat_arrays([counts.field(1), pa.array([batch.num_rows])])], ["word", "n"])


def ending_unit(word: bytes) -> int:
    """The unit of a word outside the most frequent ones."""
    return WORD_UNITS + crc32(word[-2:]) % ENDING_UNITS


def hashed_id(word: bytes) -> int:
    """The id of a word that tasks don't hold."""
    return _HASHED | int.from_bytes(blake2b(word, digest_size=8).digest()) >> 3


def _each(words: pa.Array, number: Callable[[bytes], int]) -> np.ndarray:
    """A number for each word, worked out once for words that repeat."""
    found = words.dictionary_encode()
    numbers = np.fromiter(map(number, found.dictionary.to_pylist()), np.int64, len(found.dictionary))
    return numbers[found.indices.to_numpy()]


class HeldWords:
    """Counts and units of the end and the most frequent words; bounded by ``HELD_WORDS``."""

    def __init__(self, words: list[bytes], counts: list[int]):
        if END not in words[:1]:
            words, counts = [END, *words], [0, *counts]
        self.words = pa.array(words, type=pa.binary())
        self.counts = np.array(counts, dtype=np.int64)
        self.logs = np.log10(self.counts + 0.5)
        self.units = np.array([i if i < WORD_UNITS else ending_unit(word)
                               for i, word in enumerate(words)], dtype=np.int64)

    def find(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Place of each word (-1: not held), and the words not held."""
        places = pc.index_in(words, value_set=self.words)
        return places.fill_null(-1).to_numpy().astype(np.int64), words.filter(places.is_null())

    def units_of(self, places: np.ndarray, others: pa.Array) -> np.ndarray:
        units = self.units[places]
        units[places < 0] = _each(others, ending_unit)
        return units

    def ids_of(self, places: np.ndarray, others: pa.Array) -> np.ndarray:
        ids = places + CLASSES
        ids[places < 0] = _each(others, hashed_id)
        return ids


_PLACES_TYPE = "places array<int>, others array<binary>"


def _placer(model):
    """Column function: a text's tokens as places of held words, ending with the end, and the words not held."""
    def place(texts: pa.Array) -> pa.Array:
        words, sizes = words_of(texts)
        places, others = model.value.find(words)
        missing = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[places < 0], minlength=len(sizes))
        ends = np.cumsum(sizes)
        return pa.StructArray.from_arrays(
            [_lists(sizes + 1, pa.array(np.insert(places, ends, 0).astype(np.int32))), _lists(missing, others)],
            ["places", "others"])
    return F.arrow_udf(place, _PLACES_TYPE)


def _lists(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), values)


def _placed(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
    """The tokens of all texts of a batch in a row. Each text follows an end."""
    return batch.column("places").flatten().to_numpy().astype(np.int64), batch.column("others").flatten()


def _count_pairs(held):
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(UNITS * UNITS, dtype=np.int64)
        for batch in batches:
            chain = np.r_[held.value.units[:1], held.value.units_of(*_placed(batch))]
            total += np.bincount(chain[:-1] * UNITS + chain[1:], minlength=UNITS * UNITS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "n"])
    return pairs


def _information(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """A class for each unit, by the exchange algorithm.

    ``pairs[u, v]`` counts unit v right after u. Units start spread by
    frequency. Each in turn moves to the class that gives the class bigrams the
    highest likelihood, until a sweep moves none.
    """
    units = len(pairs)
    classes = min(classes, units)
    order = np.argsort(-pairs.sum(axis=1), kind="stable")
    of = np.empty(units, dtype=np.int64)
    of[order] = np.arange(units) % classes
    member = np.zeros((units, classes))
    member[np.arange(units), of] = 1
    table_ = member.T @ pairs @ member
    while True:
        moved = 0
        for u in order.tolist():
            own, old = pairs[u, u], of[u]
            after = np.bincount(of, weights=pairs[u], minlength=classes)
            before = np.bincount(of, weights=pairs[:, u], minlength=classes)
            after[old] -= own
            before[old] -= own
            table_[old] -= after
            table_[:, old] -= before
            table_[old, old] -= own
            now = _information(table_)
            rows = _information(table_ + after) - now
            columns = _information(table_ + before[:, None]) - now
            diagonal = np.diag(table_)
            gain = (rows.sum(axis=1) - np.diag(rows) + columns.sum(axis=0) - np.diag(columns)
                    + _information(diagonal + after + before + own) - np.diag(now))
            for sums, add in ((table_.sum(axis=1), after), (table_.sum(axis=0), before)):
                gain -= _information(sums + add.sum() + own) - _information(sums)
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            of[u] = new
            moved += new != old
            table_[new] += after
            table_[:, new] += before
            table_[new, new] += own
        if not moved:
            break
    return of


def _summed(word: np.ndarray, code: np.ndarray, n: np.ndarray) -> tuple:
    """Counts added up by word and code, in order of both."""
    order = np.lexsort((code, word))
    word, code = word[order], code[order]
    first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (code[1:] != code[:-1])][:len(word)])
    return word[first], code[first], np.add.reduceat(n[order], first) if len(first) else n


def _count_rare_neighbours(model):
    """How often each word outside the most frequent ones has each neighbour that tasks don't hold.

    ``near`` is twice the neighbour's id, plus one if it comes before the word.
    """
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, of = model.value
        chain, size = [], 0

        def flush() -> pa.RecordBatch:
            joined = np.concatenate([np.zeros(1, np.int64), *chain])
            left, right = joined[:-1], joined[1:]
            a, b = (left >= CLASSES) & (right >= _HASHED), (right >= CLASSES) & (left >= _HASHED)
            near = np.concatenate([right[a] * 2, left[b] * 2 + 1])
            word, near, n = _summed(np.concatenate([left[a], right[b]]), near, np.ones(len(near), np.int64))
            return pa.RecordBatch.from_arrays([pa.array(word), pa.array(near), pa.array(n)],
                                              ["word", "near", "n"])

        for batch in batches:
            places, others = _placed(batch)
            found = held.ids_of(places, others)
            frequent = (places >= 0) & (places < WORD_UNITS)
            found[frequent] = of[places[frequent]]
            chain.append(found)
            size += len(found)
            if size >= _SUMMED:
                yield flush()
                chain, size = [], 0
        yield flush()
    return neighbours


def _vocabulary(model):
    """Id, count and first class of each word outside the most frequent ones."""
    def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, of = model.value
        for batch in batches:
            places, others = held.find(batch.column(0))
            ids, units = held.ids_of(places, others), held.units_of(places, others)
            rows = pa.RecordBatch.from_arrays(
                [pa.array(ids), batch.column(0), batch.column(1), pa.array(of[units])],
                ["id", "word", "n", "class"])
            yield rows.filter(pa.array((places < 0) | (places >= WORD_UNITS)))
    return vocabulary


def _vectors(word: np.ndarray, code: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """One row for each word, with its codes and their counts."""
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]][:len(word)])
    offsets = pa.array(np.r_[first, len(word)].astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(word[first]), pa.ListArray.from_arrays(offsets, pa.array(code.astype(np.int16))),
         pa.ListArray.from_arrays(offsets, pa.array(n.astype(np.int32)))], ["word", "codes", "counts"])


_VECTORS = "word long, codes array<short>, counts array<int>"
_JOINED_VECTORS = "word long, codes array<short>, counts array<long>"


def _join_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each word, from rows in order of words. A code may come several times in it."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        word, sizes = batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy()
        code, n = batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy().astype(np.int64)
        if last is not None:
            word, sizes = np.r_[last[0][:1], word], np.r_[len(last[0]), sizes]
            code, n = np.r_[last[1], code], np.r_[last[2], n]
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        starts = np.r_[0, np.cumsum(sizes)][first]
        # The next batch may go on with the last word, so its counts are added up and wait.
        end = starts[-1]
        last = _summed(np.full(len(code) - end, word[-1]), code[end:], n[end:])
        offsets = pa.array(starts.astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(word[first[:-1]]), pa.ListArray.from_arrays(offsets, pa.array(code[:end].astype(np.int16))),
             pa.ListArray.from_arrays(offsets, pa.array(n[:end]))], ["word", "codes", "counts"])
    if last is not None:
        offsets = pa.array([0, len(last[0])], type=pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(last[0][:1]), pa.ListArray.from_arrays(offsets, pa.array(last[1].astype(np.int16))),
             pa.ListArray.from_arrays(offsets, pa.array(last[2]))], ["word", "codes", "counts"])


def _held_neighbours(model):
    """The classes of each word's neighbours, counted while reading the tokens.

    Neighbours that tasks don't hold are left out.
    """
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, classes = model.value
        chain, rare, size = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], 0

        def flush() -> Iterator[pa.RecordBatch]:
            places, ids_of = np.concatenate(chain), np.concatenate(rare)
            found = np.where(places < 0, -1, classes[places])
            words, codes = [], []
            for word, near, after in ((slice(None, -1), slice(1, None), True), (slice(1, None), slice(None, -1), False)):
                at = np.flatnonzero(((places[word] < 0) | (places[word] >= WORD_UNITS)) & (places[near] >= 0))
                start = 0 if after else np.where(places[near][at] < WORD_UNITS, _BEFORE, _BEFORE_OTHER)
                words.append(ids_of[word][at])
                codes.append(start + found[near][at])
            word, code = np.concatenate(words), np.concatenate(codes)
            few = word >= _HASHED
            pairs, n = np.unique(word[~few] << 8 | code[~few], return_counts=True)
            yield _vectors(pairs >> 8, pairs & 255, n)
            yield _vectors(*_summed(word[few], code[few], np.ones(int(few.sum()), np.int64)))

        for batch in batches:
            places, others = _placed(batch)
            chain.append(places)
            rare.append(held.ids_of(places, others))
            size += len(places)
            if size >= _SUMMED:
                yield from flush()
                chain, rare, size = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], 0
        yield from flush()
    return vectors


def _rare_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of word, code and count as one row for each word in a stretch of rows."""
    for batch in batches:
        if batch.num_rows:
            yield _vectors(*_summed(*(c.to_numpy().astype(np.int64) for c in batch.columns)))


def _entries(batch: pa.RecordBatch) -> tuple:
    """Row, code and count of each neighbour class, and each row's own class."""
    codes, counts = batch.column(1), batch.column(2)
    row = np.repeat(np.arange(len(codes)), np.diff(codes.offsets.to_numpy()))
    code, n = codes.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy().astype(np.int64)
    own = np.zeros(len(codes), dtype=np.int64)
    mark = code >= _OWN
    own[row[mark]] = code[mark] - _OWN
    return row[~mark], code[~mark], n[~mark], own


def _count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Class pairs with a word outside the most frequent ones; then such words by class."""
    total = np.zeros(CLASSES * (CLASSES + 1))
    for batch in batches:
        row, code, n, own = _entries(batch)
        # A pair of two such words counts where its first word is.
        once = code < _BEFORE_OTHER
        row, code, n = row[once], code[once], n[once]
        pair = np.where(code < _BEFORE, own[row] * CLASSES + code, (code - _BEFORE) * CLASSES + own[row])
        total += np.bincount(pair, weights=n, minlength=len(total))
        total[CLASSES ** 2:] += np.bincount(own, minlength=CLASSES)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pair", "n"])


def best_classes(row: np.ndarray, code: np.ndarray, n: np.ndarray, own: np.ndarray,
                 pairs: np.ndarray) -> np.ndarray:
    """The class with the largest exchange gain for each word, while all others stay."""
    code = np.where(code >= _BEFORE_OTHER, code - CLASSES, code)
    row, code, n = _summed(row, code, n)

    def gains(before: np.ndarray, n: np.ndarray, own: np.ndarray) -> np.ndarray:
        gain = _information(before + n[:, None]) - _information(before)
        at = np.arange(len(n)), own
        gain[at] = _information(before[at]) - _information(before[at] - n)
        return gain

    gain = np.add.reduceat(gains(np.concatenate([pairs.T, pairs])[code], n, own[row]),
                           np.searchsorted(row, np.arange(len(own))), axis=0)
    times = np.bincount(row, weights=n * (code < _BEFORE), minlength=len(own))
    for sums in (pairs.sum(axis=1), pairs.sum(axis=0)):
        gain -= gains(np.broadcast_to(sums, gain.shape), times, own)
    best, each = gain.argmax(axis=1), np.arange(len(own))
    return np.where(gain[each, best] > gain[each, own] + 1e-9, best, own)


def _move_words(pairs: np.ndarray):
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(best_classes(*_entries(batch), pairs))], ["word", "class"])
    return move


def _likelihood(pairs: np.ndarray) -> float:
    """Log likelihood of the class bigrams, but for a part that no exchange changes."""
    return float(_information(pairs).sum() - _information(pairs.sum(axis=1)).sum()
                 - _information(pairs.sum(axis=0)).sum())


def place_words(learned: DataFrame, words: DataFrame, held: HeldWords, units: np.ndarray,
                of: np.ndarray) -> tuple:
    """A class for every training word, from the classes ``of`` the units.

    Returns the classes of held words, a table ``word, n, class`` of all others,
    the counts of class pairs, and the number of distinct words in each class.
    """
    spark = learned.sparkSession
    model = spark.sparkContext.broadcast((held, of))
    vocabulary = materialise(words.mapInArrow(_vocabulary(model), "id long, word binary, n long, class long"),
                             "vocabulary")
    near = materialise(learned.mapInArrow(_count_rare_neighbours(model), "word long, near long, n long")
                       .groupBy("word", "near").agg(F.sum("n").alias("n")), "rare-neighbours")
    top = min(WORD_UNITS, len(held.counts))
    member = np.eye(CLASSES)[of[:top]]
    fixed = member.T @ units[:top, :top] @ member
    fixed_words = member[held.counts[:top] > 0].sum(axis=0)
    placed, best = vocabulary.select(F.col("id").alias("word"), "class"), None
    while True:
        classes = of[held.units]
        found = placed.where(F.col("word") < _HASHED).toPandas()
        classes[found["word"].to_numpy(dtype=np.int64) - CLASSES] = found["class"]
        known = spark.sparkContext.broadcast((held, classes))
        rare = placed.where(F.col("word") >= _HASHED).select(F.col("word").alias("id"), "class")
        code = F.when(F.col("near") % 2 == 0, F.col("class")).otherwise(F.col("class") + _BEFORE_OTHER)
        joined = near.join(rare, F.shiftright("near", 1) == F.col("id")).select("word", code.alias("code"), "n")
        vectors = (learned.mapInArrow(_held_neighbours(known), _VECTORS)
                   .union(joined.mapInArrow(_rare_classes, _VECTORS))
                   .union(placed.select("word", F.array((F.col("class") + _OWN).cast("short")), F.array(F.lit(1)))))
        place = new_work_dir(spark, "class-neighbours")
        (vectors.repartition("word").sortWithinPartitions("word")
         .mapInArrow(_join_vectors, _JOINED_VECTORS).write.parquet(place))
        vectors = spark.read.schema(_JOINED_VECTORS).parquet(place)
        sums = (vectors.mapInArrow(_count_classes, "pair long, n double")
                .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
        total = np.zeros(CLASSES * (CLASSES + 1))
        total[sums["pair"].to_numpy(dtype=np.int64)] = sums["n"]
        pairs = fixed + total[:CLASSES ** 2].reshape(CLASSES, CLASSES)
        value, before = _likelihood(pairs), best and best[0]
        if best is None or value > before:
            best = value, classes, placed, pairs, fixed_words + total[CLASSES ** 2:]
        settled = before is not None and value - before <= _LEAST_GROWTH * abs(before)
        if not settled:
            placed = materialise(vectors.mapInArrow(_move_words(pairs), "word long, class long"), "placed")
        # Each round's counts are large, and no later round reads them.
        remove_path(spark, place)
        if settled:
            break
    _, classes, placed, pairs, sizes = best
    rare = placed.where(F.col("word") >= _HASHED).select(F.col("word").alias("at"), F.col("class").alias("of"))
    others = vocabulary.join(rare, F.col("id") == F.col("at")).select("word", "n", F.col("of").alias("class"))
    return classes, materialise(others, "rare-words"), pairs, sizes


def class_log_chances(counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """log10 of P(class after class) over the class's emission total, for each pair of classes.

    A class has as many tokens as pairs that it begins.
    """
    share = (counts.sum(axis=0) + 1) / (counts.sum() + len(counts))
    chance = (counts + _PRIOR * share) / (counts.sum(axis=1, keepdims=True) + _PRIOR)
    emission = counts.sum(axis=1) + 0.5 * (words + 1)
    return np.log10(chance) - np.log10(emission)


_SCORE_TYPE = ("n_tokens long, n_held long, held_log double, class_log double, "
               "others array<struct<at: int, word: binary, ending: int, before: int, after: int>>")


def _scorer(model):
    """Column function: a text's score but for words not held, and those with their neighbours' classes.

    A neighbour that is not held either has class -1.
    """
    def score(places: pa.Array, words: pa.Array) -> pa.Array:
        held, of, known, chances = model.value
        starts, sizes = places.offsets.to_numpy()[:-1], places.value_lengths().to_numpy()
        starts = starts - starts[:1]
        places, others = places.flatten().to_numpy().astype(np.int64), words.flatten()
        missing = places < 0
        # Every text ends with the end, so each begins after one.
        classes = np.r_[known[:1], np.where(missing, -1, known[places]), 0]
        left, right = classes[:-2], classes[1:-1]
        inside = np.where((left >= 0) & (right >= 0), chances[left, right], 0.0)
        at = np.flatnonzero(missing)
        rest = pa.StructArray.from_arrays(
            [pa.array(column.astype(np.int32)) if column is not others else others for column in (
                at - np.repeat(starts, sizes)[at], others, of[_each(others, ending_unit)], left[at], classes[at + 2])],
            ["at", "word", "ending", "before", "after"])
        columns = [np.where(missing, 0, held.counts[places] > 0), np.where(missing, 0.0, held.logs[places]), inside]
        sums = [np.add.reduceat(c, starts) if len(starts) else c for c in columns]
        return pa.StructArray.from_arrays(
            [pa.array(sizes.astype(np.int64)), *map(pa.array, sums), _lists(words.value_lengths().to_numpy(), rest)],
            ["n_tokens", "n_held", "held_log", "class_log", "others"])
    return F.arrow_udf(score, _SCORE_TYPE)


def _rest_scorer(model):
    """Column function: the class part of a text's pairs with words not held, given in order."""
    def score(texts: pa.Array) -> pa.Array:
        chances = model.value[-1]
        _, own, before, after = (c.to_numpy() for c in texts.flatten().flatten())
        # The end is held, so a word not held has one after it in its text.
        after = np.where(after < 0, np.r_[own[1:], 0][:len(own)], after)
        logs = chances[own, after] + np.where(before < 0, 0, chances[before, own])
        ends = np.cumsum(texts.value_lengths().to_numpy())
        return pa.array(np.diff(np.r_[0, np.cumsum(logs)][np.r_[0, ends]]))
    return F.arrow_udf(score, "double")


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """log10 probabilities of every text, from a model of those where ``training`` holds.

    Returns ``doc_id, training, n_tokens, n_known, train_tokens, base_score,
    score``, one row for each input row. A null text counts as empty: it is one
    end. ``base_score`` is that of single words with half a count added to each.
    Without training text every word is new, and the scores say so.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    words = materialise(texts.where("training").select("text").mapInArrow(_count_words, "word binary, n long")
                        .groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = words.agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).first()
    tokens, distinct = total["tokens"] or 0, total["words"]
    top = words.orderBy(F.col("word") != F.lit(END), F.desc("n"), "word").limit(HELD_WORDS).toPandas()
    held = HeldWords([bytes(w) for w in top["word"]], top["n"].tolist())
    shared = spark.sparkContext.broadcast(held)
    # Texts are split into words once more; all later steps read places.
    placed = materialise(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "training",
                                      _placer(shared)("text").alias("t"))
                         .select("row", "doc_id", "training", "t.*"), "placed-texts")
    learned = placed.where("training").select("places", "others")
    units = np.zeros(UNITS * UNITS)
    found = (learned.mapInArrow(_count_pairs(shared), "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    units[found["pair"].to_numpy(dtype=np.int64)] = found["n"]
    units = units.reshape(UNITS, UNITS)
    of = exchange(units)
    known, rare, pairs, sizes = place_words(learned, words, held, units, of)
    model = spark.sparkContext.broadcast((held, of, known, class_log_chances(pairs, sizes)))

    scored = materialise(placed.select("row", "doc_id", "training", _scorer(model)("places", "others").alias("s"))
                         .select("row", "doc_id", "training", "s.*"), "scores")
    discard(placed)
    others = scored.select("row", F.explode("others").alias("o")).select("row", "o.*")
    count = F.coalesce("n", F.lit(0))
    own = F.coalesce("class", "ending").cast("int")
    rest = (others.withColumnRenamed("word", "found").join(rare, F.col("found") == F.col("word"), "left")
            .groupBy("row").agg(F.sum(F.log10(count + 0.5)).alias("other_log"),
                                F.sum(F.when(count > 0, 1).otherwise(0)).alias("other_known"),
                                F.sort_array(F.collect_list(F.struct("at", own.alias("own"), "before", "after")))
                                .alias("places"))
            .withColumn("other_class", _rest_scorer(model)("places")).drop("places"))
    word_log = F.col("held_log") + F.coalesce("other_log", F.lit(0.0))
    unit_log = math.log10(tokens + 0.5 * (distinct + 1))
    return scored.drop("others").join(rest, "row", "left").select(
        "doc_id", "training", "n_tokens",
        (F.col("n_held") + F.coalesce("other_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (word_log - F.col("n_tokens") * unit_log).alias("base_score"),
        (word_log + F.col("class_log") + F.coalesce("other_class", F.lit(0.0))).alias("score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole corpus; a fifth of the documents is held out from training."""
    docs = table(spark, folder, "documents")
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(5))
    return (score_texts(docs, fold != 1).withColumn("held_out", ~F.col("training"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
