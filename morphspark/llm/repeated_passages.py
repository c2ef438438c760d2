"""Removal of passages that repeat anywhere in a corpus, byte for byte.

1. Every window of ``length`` bytes has an anchor: the short gram in it with the
   smallest fingerprint. Equal windows have equal anchors at equal places, so
   repeats only need to be sought among texts that share an anchor. Neighbouring
   windows with one anchor form a region. Equal regions are counted, not
   compared. Where very many regions share an anchor, as around a line that is
   common everywhere, they are cut at longer anchors, which far fewer share.
2. Regions that share an anchor but differ meet in one task. Cut into small
   blocks that line up with the anchor, they become one sequence of symbols,
   whose suffixes are sorted to give its Burrows-Wheeler transform. Backward
   extension, breadth first from the empty string, yields the common prefixes
   of neighbouring suffixes by increasing length and stops at the number of
   blocks that any window holds. Neighbours not parted by then share as much.
3. Of these candidates, the windows with equal bytes repeat. Every byte that a
   repeating window covers is removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from morphspark.llm.fingerprints import gram_hashes, gram_hashes_at, mix, span_hashes
from morphspark.llm.frames import discard, materialise, table

#: Bytes of the shortest passage that counts as a repeat.
LENGTH = 400
_GRAM = 32
_BLOCK = 16
#: Regions that a task compares at a time; those of an anchor with more are cut at longer anchors.
PART_REGIONS = 5_000
_PLACE = np.uint64((1 << 31) - 1)


def regions_of(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, fingerprint, first and last window start, and lead (see ``finer_regions``) of each region."""
    grams = gram_hashes(data, _GRAM)
    width = length - _GRAM + 1
    if len(grams) < width:
        return (np.zeros(0, np.int64),) * 5
    # The smallest value in each stretch of ``width``; of equal ones, the first.
    values = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    rows = np.full(-(-len(grams) // width) * width, np.uint64(2 ** 64 - 1))
    rows[:len(grams)] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    places = (np.minimum(behind[:len(grams) - width + 1], ahead[width - 1:len(grams)]) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    last = np.append(first[1:], len(places)) - 1
    at = places[first]
    region = mix(span_hashes(data, first, last + length) + (at - first).astype(np.uint64))
    return grams[at].view(np.int64), region.view(np.int64), first, last, (at - first) % _BLOCK


def finer_regions(data: np.ndarray, first: np.ndarray, last: np.ndarray, lead: np.ndarray, length: int,
                  step: int) -> tuple[np.ndarray, ...]:
    """Cut regions into smaller ones, of ``step`` windows at most, that have longer anchors.

    ``lead`` is how far into a region its first block begins, blocks being lined up
    with the anchor. A window's new anchor is the stretch of whole blocks of ``step``
    bytes from the first block in it, as many as every window holds. Equal windows
    have equal blocks, so they still share an anchor. With a ``step`` of 1 the window
    itself is the anchor, and equal ones only need to be counted.
    """
    lead = lead % step
    count = (last - first - lead + step - 1) // step + 1
    of = np.repeat(np.arange(len(first)), count)
    at = (first + lead)[of] + (np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)) * step
    low, high = np.maximum(first[of], at - step + 1), np.minimum(last[of], at)
    anchor = span_hashes(data, at, at + (length - step + 1) // step * step)
    region = mix(span_hashes(data, low, high + length) + (at - low).astype(np.uint64))
    return anchor.view(np.int64), region.view(np.int64), low, high, at - low


def _bytes(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), dtype=np.uint8) if value.is_valid else np.zeros(0, np.uint8)


def _lists(parts: list[tuple], names: list[str]) -> pa.Array:
    """A list of structs for each tuple of equally long arrays."""
    offsets = np.cumsum([0, *(len(p[0]) for p in parts)]).astype(np.int32)
    columns = [np.concatenate([np.zeros(0, np.int64), *(p[k] for p in parts)]) for k in range(len(names))]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
        [pa.array(c) for c in columns], names))


_REGION = ["anchor", "region", "first", "last", "lead"]
_REGIONS = f"array<struct<{', '.join(f'{name}: long' for name in _REGION)}>>"


def _sketcher(length: int):
    def sketch(texts: pa.Array) -> pa.Array:
        return _lists([regions_of(_bytes(t), length) for t in texts], _REGION)
    return F.arrow_udf(sketch, _REGIONS)


def _splitter(length: int, step: int):
    """Column function: the wanted regions of a text, cut by ``finer_regions``."""
    def split(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        return _lists([finer_regions(_bytes(text), *(np.array([w[c] for w in wants]) for c in _REGION[2:]), length, step)
                       for text, wants in zip(texts, wanted.to_pylist())], _REGION)
    return F.arrow_udf(split, _REGIONS)


def _cutter(length: int):
    """Column function: the bytes of the wanted regions of a text."""
    kind = pa.list_(pa.struct([("anchor", pa.int64()), ("region", pa.int64()), ("lead", pa.int64()),
                               ("data", pa.binary())]))

    def cut(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for text, wants in zip(texts, wanted.to_pylist()):
            data = text.as_py()
            out.append([{"anchor": w["anchor"], "region": w["region"], "lead": w["lead"],
                         "data": data[w["first"]:w["last"] + length]} for w in wants])
        return pa.array(out, type=kind)
    return F.arrow_udf(cut, "array<struct<anchor: long, region: long, lead: long, data: binary>>")


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the length compared."""
    rank, step, size = symbols.astype(np.int64), 1, len(symbols)
    while True:
        key = rank * (size + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        step *= 2
        if step >= size or rank[order[-1]] == size - 1:
            return order


def shared_prefixes(symbols: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """Which neighbours in suffix order share a prefix of ``least`` symbols or more.

    Entry k is about suffixes k - 1 and k. Intervals of suffixes that begin with
    one string are extended backward, all of one length at a time. The end of a
    new interval parts two suffixes whose common prefix has just that length.
    """
    size = len(symbols)
    before = symbols[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    step = np.empty(size, dtype=np.int64)
    step[by_symbol] = np.arange(size)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    following, previous = np.full(size, size), np.full(size, -1)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    parted = np.zeros(size + 1, dtype=bool)
    parted[[0, size]] = True
    low, high = np.array([0]), np.array([size - 1])
    for _ in range(least):
        sizes = high - low + 1
        ends = np.repeat(high, sizes)
        starts = np.repeat(low, sizes)
        inside = np.arange(len(ends)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts
        low = np.sort(step[inside[previous[inside] < starts]])
        high = np.sort(step[inside[following[inside] > ends]])
        new = ~parted[high + 1]
        low, high = low[new], high[new]
        parted[high + 1] = True
        if not len(low):
            break
    return ~parted[:size]


def repeated_windows(texts: list[bytes], lead: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, window start) of each window that also occurs elsewhere in ``texts``.

    ``lead`` is where the first block of each text begins.
    """
    sizes = np.array([len(t) for t in texts])
    base = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    blocks = (sizes - lead) // _BLOCK
    owner = np.repeat(np.arange(len(texts)), blocks + 1)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(blocks + 1) - blocks - 1, blocks + 1)
    start = base[owner] + lead[owner] + place * _BLOCK
    real = place < blocks[owner]
    # A text ends in a symbol of its own, smaller than all blocks.
    symbols = owner.copy()
    symbols[real] = len(texts) + np.unique(
        gram_hashes_at(data, _BLOCK, start[real]), return_inverse=True)[1]
    order = sort_suffixes(symbols)
    shared = np.flatnonzero(shared_prefixes(symbols, order, (length - _BLOCK + 1) // _BLOCK))
    found = np.unique(order[np.concatenate([shared, shared - 1])])
    # Windows whose first whole block is a candidate's.
    low, high = base[owner[found]], (base + sizes)[owner[found]] - length
    window = np.concatenate([place[(place >= low) & (place <= high)]
                             for place in (start[found] - k for k in range(_BLOCK))])
    _, which, times = np.unique(gram_hashes_at(data, length, window), return_inverse=True, return_counts=True)
    again = times[which] > 1
    place = np.sort(window[again])
    of = np.searchsorted(base, place, side="right") - 1
    return of, place - base[of]


def _searcher(length: int):
    def search(group: pa.Table) -> pa.Table:
        keys = np.stack([group.column(c).to_numpy() for c in ("anchor", "region")], axis=1)
        keep = np.unique(keys, axis=0, return_index=True)[1]
        keys = keys[keep]
        texts = [group.column("data")[i].as_py() for i in keep.tolist()]
        of, start = repeated_windows(texts, group.column("lead").to_numpy()[keep], length)
        first = np.append(True, (np.diff(start) != 1) | (np.diff(of) != 0))[:len(of)]
        last = np.append(first[1:], True)[:len(of)]
        return pa.table({"anchor": keys[of[first], 0], "region": keys[of[first], 1],
                         "low": start[first], "high": start[last]})
    return search


def _remover(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, covered in zip(texts, spans.to_pylist()):
        data = text.as_py() or b""
        kept, at, removed, runs = [], 0, 0, 0
        for low, high in sorted((s["low"], s["high"]) for s in covered or []):
            if low > at or not runs:
                kept.append(data[at:low])
                runs += 1
                at = low
            if high > at:
                removed += high - at
                at = high
        kept.append(data[at:])
        out.append({"n_removed": removed, "n_spans": runs, "kept": b"".join(kept)})
    return pa.array(out, type=pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                         ("kept", pa.binary())]))


def _exploded(sketches: DataFrame) -> DataFrame:
    """A row for each region of each distinct text."""
    return sketches.select("__key", "copies", "id", F.explode("regions").alias("r")).select(
        "__key", "copies", "id", "r.*")


def _distinct(places: DataFrame) -> DataFrame:
    """Each distinct region, how often it occurs (``n``), and one place that has it (``at``)."""
    return places.groupBy("anchor", "region").agg(
        F.sum("copies").alias("n"), F.min(F.struct("__key", "id", "first", "last", "lead")).alias("at"))


def _with_text(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with the texts that it names; its key and id become ``of_key`` and ``of_id``."""
    named = wanted.withColumnsRenamed({"__key": "of_key", "id": "of_id"})
    return rows.join(named, (F.col("__key") == F.col("of_key")) & F.col("id").eqNullSafe(F.col("of_id")))


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Add ``repeats`` (``n_removed``, ``n_spans``, ``kept`` bytes) to every row.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else, in the same text or another; texts are judged as they come,
    so all copies of a passage go. ``n_spans`` counts the runs removed. A null
    text counts as empty. Shorter texts stay whole.
    """
    key = F.unhex(F.md5(F.coalesce(F.col(text_column), F.lit(""))))
    keyed = docs.withColumn("__key", key)
    rows = keyed.where(F.octet_length(text_column) >= length).select(
        "__key", F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    sketches = materialise(
        rows.select("__key", "id", _sketcher(length)("text").alias("regions")).groupBy("__key")
        .agg(F.count("*").alias("copies"), F.min("id").alias("id"), F.first("regions").alias("regions")),
        "regions")
    places = _exploded(sketches)
    stored = [materialise(_distinct(places), "distinct-regions")]
    regions = stored[0]
    for step in (_BLOCK, 1):
        crowded = materialise(regions.groupBy(F.col("anchor").alias("of")).agg(F.count("*").alias("m"))
                              .where(F.col("m") > PART_REGIONS).select("of"), "crowded-anchors")
        if crowded.isEmpty():
            break
        split = places.join(crowded, F.col("anchor") == F.col("of")).groupBy("__key", "copies", "id").agg(
            F.collect_list(F.struct("first", "last", "lead")).alias("wanted"))
        # Rows that repeat both text and id would count twice.
        finer = _exploded(materialise(
            _with_text(rows, split).select("of_key", "copies", "of_id", _splitter(length, step)(
                "text", "wanted").alias("regions")).dropDuplicates(["of_key"])
            .withColumnsRenamed({"of_key": "__key", "of_id": "id"}), "finer-regions"))
        stored.append(materialise(_distinct(finer), "distinct-regions"))
        regions = regions.join(crowded, F.col("anchor") == F.col("of"), "left_anti").union(stored[-1])
        places = places.union(finer)
    shared = materialise(regions.groupBy(F.col("anchor").alias("of")).agg(F.count("*").alias("m"))
                         .where("m > 1"), "shared-anchors")
    buckets = max(1, (shared.agg(F.sum("m")).first()[0] or 0) // PART_REGIONS)
    wanted = (regions.join(shared, F.col("anchor") == F.col("of")).groupBy("at.__key", "at.id")
              .agg(F.collect_list(F.struct("anchor", "region", "at.lead", "at.first", "at.last")).alias("wanted")))
    cut = (_with_text(rows, wanted)
           .select(F.explode(_cutter(length)("text", "wanted")).alias("c")).select("c.*"))
    found = cut.groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket")).applyInArrow(
        _searcher(length), "anchor long, region long, low long, high long")
    copied = regions.where("n > 1").select("anchor", "region", F.lit(0).cast("long").alias("low"),
                                           (F.col("at.last") - F.col("at.first")).alias("high"))
    found = materialise(found.union(copied).withColumnsRenamed({"anchor": "a", "region": "r"}), "repeats")
    for each in stored:
        discard(each)
    spans = (places.join(found, (F.col("anchor") == F.col("a")) & (F.col("region") == F.col("r")))
             .groupBy(F.col("__key").alias("__covers")).agg(F.collect_list(F.struct(
                 (F.col("first") + F.col("low")).alias("low"),
                 (F.col("first") + F.col("high") + length).alias("high"))).alias("__spans")))
    removed = F.arrow_udf(_remover, "n_removed long, n_spans long, kept binary")
    return (keyed.join(spans, F.col("__key") == F.col("__covers"), "left")
            .withColumn("repeats", removed(F.col(text_column).cast("binary"), F.col("__spans")))
            .drop("__key", "__covers", "__spans"))


def _readable(kept: pa.Array) -> pa.Array:
    return pa.array([k.as_py().decode("utf-8", "ignore") for k in kept], type=pa.string())


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents without their repeated passages, all columns kept.

    Characters cut in two by a passage's edge go with it. A document left
    without text stays as an empty one.
    """
    text = F.arrow_udf(_readable, "string")(F.col("repeats.kept"))
    others = [c for c in docs.columns if c != "text"]
    packed = docs.select("doc_id", "text", F.struct(*others).alias("__others"))
    return remove_repeats(packed, length).withColumn("__text", text).select(
        *[(F.col("__text") if c == "text" else F.col("__others")[c]).alias(c) for c in docs.columns])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document of the corpus, and what remains."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))
