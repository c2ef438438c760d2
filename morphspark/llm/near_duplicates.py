"""Near-duplicate documents: MinHash bands and sequential Bayesian verification.

1. Each text becomes the set of its word shingles and a MinHash signature, cut
   into bands. Texts with equal sets are one class from then on.
2. Classes that share a band fall into one candidate group, found as connected
   components, so a band with many members costs one link per member.
3. Within a group, signatures are compared a batch of hashes at a time. A pair
   is dropped once the posterior chance that it reaches the threshold falls
   below the miss probability. Survivors are compared on their full sets,
   unless links already join them.
4. Components over the confirmed links give each document's group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from morphspark.llm.components import Forest, connected_components
from morphspark.llm.fingerprints import mix, shingle_set, word_hashes
from morphspark.llm.frames import materialise, table

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Chance of missing a pair that lies exactly on the threshold, in banding and in pruning.
MISS_PROBABILITY = 1e-5
_BAND_ROWS = 5
#: Hashes compared before each look at the posterior.
_BATCH = 20
#: Members of a candidate group that one task compares; larger groups are compared by pairs of parts.
PART_MEMBERS = 1000


def band_count(percent: int, miss: float = MISS_PROBABILITY) -> int:
    """Bands needed so that a pair on the threshold shares none with chance ``miss``."""
    return math.ceil(math.log(miss) / math.log1p(-(percent / 100) ** _BAND_ROWS))


def least_matches(percent: int, hashes: int, miss: float = MISS_PROBABILITY) -> int:
    """Fewest equal hashes, of so many, at which a pair is still worth a look.

    With a uniform prior, the posterior chance of reaching similarity t after m
    of n matches is that of at most m successes in n + 1 trials of chance t.
    """
    t, below = percent / 100, 0.0
    for m in range(hashes + 1):
        below += math.comb(hashes + 1, m) * t ** m * (1 - t) ** (hashes + 1 - m)
        if below >= miss:
            return m
    return hashes


def signature(shingles: np.ndarray, hashes: int) -> np.ndarray:
    """MinHash values of a set; all ones for an empty set."""
    factors = mix(np.arange(1, hashes + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.full(hashes, np.uint64(2 ** 64 - 1))
    for start in range(0, len(shingles), 4096):
        np.minimum(out, (factors[:, None] * shingles[start:start + 4096]).min(axis=1), out=out)
    return out


def _shingles(text: str | None) -> np.ndarray:
    return shingle_set(word_hashes((text or "").encode().lower()), SHINGLE_WORDS)


def _sketcher(bands: int):
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, keys, rows = [], [], []
        for text in texts:
            shingles = _shingles(text.as_py())
            sizes.append(len(shingles))
            keys.append(int(mix(shingles + np.uint64(1)).sum(dtype=np.uint64)) - (1 << 63))
            values = signature(shingles, bands * _BAND_ROWS).reshape(bands, _BAND_ROWS)
            code = np.arange(bands, dtype=np.uint64)
            for k in range(_BAND_ROWS):
                code = mix(code * np.uint64(0x9E3779B97F4A7C15) + values[:, k])
            rows.append(code.view(np.int64))
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * bands
        values = np.concatenate([*rows, np.zeros(0, dtype=np.int64)])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, type=pa.int64()), pa.array(keys, type=pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
            ["n_shingles", "set_key", "bands"])
    return F.arrow_udf(sketch, "n_shingles long, set_key long, bands array<long>")


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the similarity, from exact counts."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    shared = int((b[at] == a).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _verifier(percent: int):
    """Confirmed links of one candidate group, as few as keep it connected."""
    hashes = band_count(percent) * _BAND_ROWS // _BATCH * _BATCH
    least = {n: least_matches(percent, n) for n in range(_BATCH, hashes + 1, _BATCH)}

    def verify(group: pa.Table) -> pa.Table:
        ids = group.column("node").to_pylist()
        parts = np.array(group.column("part").to_pylist())
        low, high = (group.column(c)[0].as_py() for c in ("low", "high"))
        sets = [_shingles(t.as_py()) for t in group.column("text")]
        signs = np.stack([signature(s, hashes) for s in sets])
        forest, found = Forest(), []
        roots = np.arange(len(ids))
        for i in range(len(ids)):
            # A pair of different parts is for the task that has both.
            others = np.arange(i + 1, len(ids))
            if low != high:
                others = others[parts[i + 1:] != parts[i]]
            others = others[roots[others] != roots[i]]
            matches = np.zeros(len(others), dtype=np.int64)
            for n in range(_BATCH, hashes + 1, _BATCH):
                if not len(others):
                    break
                matches += (signs[others, n - _BATCH:n] == signs[i, n - _BATCH:n]).sum(axis=1)
                alive = matches >= least[n]
                others, matches = others[alive], matches[alive]
            for j in others[np.argsort(-matches, kind="stable")].tolist():
                if roots[j] != roots[i] and similar(sets[i], sets[j], percent):
                    roots[roots == roots[j]] = roots[i]
                    forest.link(i, j)
                    found.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([f[0] for f in found], type=pa.int64()),
                         "b": pa.array([f[1] for f in found], type=pa.int64())})
    return verify


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """Classes that share bands, dealt to tasks: ``node, part, unit, low, high``."""
    members = classes.select("node", F.explode("bands").alias("band"))
    shared = materialise(members.groupBy("band").agg(F.min("node").alias("least"),
                                                     F.max("node").alias("most"))
                         .where("least <> most").select(F.col("band").alias("at"), "least"), "bands")
    links = members.join(shared, F.col("band") == F.col("at")).where("node <> least")
    groups = connected_components(links.select("node", "least"))
    groups = materialise(groups.union(groups.select("component", "component").distinct()), "groups")
    sizes = materialise(groups.groupBy("component").agg(
        F.ceil(F.count("*") / PART_MEMBERS).cast("int").alias("parts")), "group-sizes")
    groups = groups.join(sizes.withColumnRenamed("component", "of"), F.col("component") == F.col("of"))
    groups = groups.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (groups.withColumn("other", other)
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .select("node", "part", "component", "low", "high"))


def near_duplicates(docs: DataFrame, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """The group of every document: ``doc_id, n_shingles, component_id, kept``.

    Documents link when their sets of five-word shingles share at least
    ``percent`` hundredths of their union; words are compared with A-Z
    lower-cased. A text of fewer words is one shingle, and one without words
    links with nothing. ``component_id`` is the smallest id that links reach,
    and the document that has it is kept. Rows that repeat an id are one
    document. A row without an id is not compared: it has no component and is
    kept.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.col(text_column).alias("text"))
    sketch = _sketcher(band_count(percent))
    rows = materialise(texts.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"),
                       "sketches")
    named = rows.where("doc_id is not null and n_shingles > 0")
    classes = materialise(named.groupBy("set_key", "n_shingles").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "classes")
    candidates = _candidate_groups(classes)
    pairs = (texts.join(candidates, F.col("doc_id") == F.col("node")).drop("doc_id")
             .groupBy("component", "low", "high")
             .applyInArrow(_verifier(percent), "a long, b long"))
    # Rows of one id with different texts are one document too.
    again = named.join(classes.select(F.col("set_key").alias("k"), F.col("n_shingles").alias("n"), "node"),
                       (F.col("set_key") == F.col("k")) & (F.col("n_shingles") == F.col("n")))
    pairs = pairs.union(again.where("doc_id <> node").select("doc_id", "node"))
    groups = connected_components(pairs)
    found = rows.join(groups, F.col("doc_id") == F.col("node"), "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    Rows are told apart by id and text together, so those that repeat an id, or
    have none, stay unless their texts are near-duplicates too. A row that
    repeats both stays once.
    """
    keyed = docs.withColumns({"__row": F.xxhash64("doc_id", "text"), "__digest": F.md5("text")})
    kept = near_duplicates(keyed, percent, "__row").where("kept").select(F.col("doc_id").alias("__kept"))
    # Rows of one key are in one place already, and the digest keeps apart any that share it by chance.
    return (keyed.join(kept, F.col("__row") == F.col("__kept"), "left_semi")
            .dropDuplicates(["__row", "doc_id", "__digest"]).drop("__row", "__digest"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus at a similarity of 0.85."""
    return near_duplicates(table(spark, folder, "documents"), 85)
