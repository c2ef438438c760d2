"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with cosine c lie sqrt(2 - 2c) apart, and at least as far apart on
any few orthonormal dimensions. Vectors are sorted by grid cells of that width
on their leading principal dimensions and cut into blocks. Two blocks are
compared only if their bounding boxes come that close. Within a pair of blocks
the sequences are halved again and again, skipping halves that are too far
apart, until short intervals are compared by a matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from morphspark.llm.components import Forest, connected_components
from morphspark.llm.frames import materialise, table

#: Vectors that the principal dimensions are fitted on; they steer speed, not results.
FIT_SAMPLE = 5000
#: Leading dimensions that make up grid cells and bounding boxes.
GRID_DIMENSIONS = 6
#: Vectors in a block, and in the intervals at which halving stops.
BLOCK, INTERVAL = 1024, 128


def principal_dimensions(vectors: DataFrame) -> np.ndarray:
    """Leading principal dimensions of a bounded sample, as columns."""
    rows = [r[0] for r in vectors.orderBy(F.xxhash64("row")).limit(FIT_SAMPLE).select("embedding").collect()]
    width = max(map(len, rows), default=1)
    sample = np.zeros((max(1, len(rows)), width))
    for i, row in enumerate(rows):
        sample[i, :len(row)] = row
    sample /= np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    axes = np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)[2]
    return axes[:GRID_DIMENSIONS].T


def _project(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    width = min(units.shape[1], axes.shape[0])
    return units[:, :width] @ axes[:width]


def _unit(values: pa.Array, size: int) -> np.ndarray:
    out = values.flatten().to_numpy().astype(np.float64).reshape(-1, size)
    out = out / np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _cells(axes: np.ndarray, width: float):
    def cells(vectors: pa.Array) -> pa.Array:
        out = [np.floor(_project(_unit(pa.array([v.as_py()]), len(v)), axes)[0] / width).astype(np.int32)
               for v in vectors]
        return pa.array([c.tolist() for c in out], type=pa.list_(pa.int32()))
    return F.arrow_udf(cells, "array<int>")


_BLOCK_TYPE = ("label string, size int, block long, row binary, vectors binary, "
               "low array<double>, high array<double>")


def _cut_blocks(axes: np.ndarray):
    """Cut each sorted partition into blocks of one label and length, one row each."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, sizes = batch.column("label").to_pylist(), batch.column("size").to_pylist()
            start = 0
            while start < len(labels):
                end = start
                while (end < len(labels) and end < start + BLOCK
                       and (labels[end], sizes[end]) == (labels[start], sizes[start])):
                    end += 1
                part = batch.slice(start, end - start)
                units = _unit(part.column("embedding"), sizes[start])
                points = _project(units, axes)
                rows = part.column("row").to_numpy()
                yield pa.RecordBatch.from_pylist([{
                    "label": labels[start], "size": sizes[start], "block": int(rows[0]),
                    "row": rows.tobytes(), "vectors": units.tobytes(),
                    "low": points.min(axis=0).tolist(), "high": points.max(axis=0).tolist()}],
                    schema=pa.schema([("label", pa.string()), ("size", pa.int32()),
                                      ("block", pa.int64()), ("row", pa.binary()),
                                      ("vectors", pa.binary()), ("low", pa.list_(pa.float64())),
                                      ("high", pa.list_(pa.float64()))]))
                start = end
    return blocks


class _Side:
    """A block's rows, unit vectors, positions on the leading dimensions and link counts."""

    def __init__(self, row: bytes, vectors: bytes, axes: np.ndarray):
        self.rows = np.frombuffer(row, dtype=np.int64)
        self.units = np.frombuffer(vectors, dtype=np.float64).reshape(len(self.rows), -1)
        self.points = _project(self.units, axes)
        self.links = np.zeros(len(self.rows), dtype=np.int64)


def join_intervals(a: _Side, b: _Side, cosine: float, forest: Forest) -> None:
    """Count the links between two sequences, and join linked rows in ``forest``."""
    width = math.sqrt(2 - 2 * cosine) + 1e-9
    stack = [(0, len(a.rows), 0, len(b.rows))]
    while stack:
        a0, a1, b0, b1 = stack.pop()
        if a0 == a1 or b0 == b1:
            continue
        p, q = a.points[a0:a1], b.points[b0:b1]
        gap = np.maximum(0, np.maximum(p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0)))
        if (gap ** 2).sum() > width ** 2:
            continue
        if max(a1 - a0, b1 - b0) > INTERVAL:
            ma, mb = (a0 + a1) // 2, (b0 + b1) // 2
            quarters = [(a0, ma, b0, mb), (a0, ma, mb, b1), (ma, a1, mb, b1)]
            same = a is b and (a0, a1) == (b0, b1)
            stack += quarters if same else [*quarters, (ma, a1, b0, mb)]
            continue
        linked = a.units[a0:a1] @ b.units[b0:b1].T >= cosine
        diagonal = a is b and a0 == b0
        if diagonal:
            np.fill_diagonal(linked, False)
        if not linked.any():
            continue
        a.links[a0:a1] += linked.sum(axis=1)
        if not diagonal:
            b.links[b0:b1] += linked.sum(axis=0)
        # Spread the smallest row over the links; one edge per row then keeps them joined.
        top = np.iinfo(np.int64).max
        left, right = a.rows[a0:a1].copy(), b.rows[b0:b1].copy()
        while True:
            new_left = np.minimum(left, np.where(linked, right, top).min(axis=1))
            new_right = np.minimum(right, np.where(linked, new_left[:, None], top).min(axis=0))
            if (new_left == left).all() and (new_right == right).all():
                break
            left, right = new_left, new_right
        for rows, roots in ((a.rows[a0:a1], left), (b.rows[b0:b1], right)):
            for row, root in zip(rows[rows != roots].tolist(), roots[rows != roots].tolist()):
                forest.link(row, root)


def _compare(cosine: float, axes: np.ndarray):
    def compare(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pairs:
            for pair in batch.to_pylist():
                a = _Side(pair["row"], pair["vectors"], axes)
                b = a if pair["row2"] is None else _Side(pair["row2"], pair["vectors2"], axes)
                forest = Forest()
                join_intervals(a, b, cosine, forest)
                for side in [a] if a is b else [a, b]:
                    found = np.flatnonzero(side.links)
                    rows = side.rows[found].tolist()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows, type=pa.int64()), pa.array(side.links[found]),
                         pa.array([forest.root(r) for r in rows], type=pa.int64())],
                        ["row", "links", "peer"])
    return compare


def link_vectors(vectors: DataFrame, cosine: float = 0.93, id_column: str = "vec_id",
                 vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Links among vectors of one label: ``vec_id, n_links, component_id, kept``.

    Each row is a vector of its own, also where ids repeat; ``component_id`` is
    the smallest id that links reach. Null and zero vectors, those with null or
    non-finite components, and those without a label link with nothing, and
    neither do vectors of different lengths. A row without an id keeps a null
    component unless it links.
    """
    rows = materialise(vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("vec_id"),
        F.col(label_column).cast("string").alias("label"),
        F.col(vector_column).cast("array<double>").alias("embedding")), "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (rows.where("label is not null and size(embedding) > 0").where(finite)
              .where(F.exists("embedding", lambda x: x != 0)).withColumn("size", F.size("embedding")))
    axes = principal_dimensions(usable)
    cell = _cells(axes, math.sqrt(2 - 2 * cosine))
    blocks = materialise(
        usable.select("row", "label", "size", "embedding", cell("embedding").alias("cell"))
        .repartitionByRange("label", "size", "cell").sortWithinPartitions("label", "size", "cell", "row")
        .drop("cell").mapInArrow(_cut_blocks(axes), _BLOCK_TYPE), "blocks")
    boxes = blocks.select("label", "size", "block", "low", "high")
    other = boxes.select(*[F.col(c).alias(c + "2") for c in boxes.columns])
    gap = F.zip_with(F.arrays_zip("low", "high"), F.arrays_zip("low2", "high2"), lambda p, q: F.greatest(
        F.lit(0.0), p["low"] - q["high2"], q["low2"] - p["high"]))
    near = F.aggregate(gap, F.lit(0.0), lambda total, x: total + x * x) <= 2 - 2 * cosine + 1e-9
    pairs = boxes.join(other, (F.col("label") == F.col("label2")) & (F.col("size") == F.col("size2"))
                       & (F.col("block") <= F.col("block2"))).where(near).select("block", "block2")
    first = blocks.select("block", "row", "vectors")
    second = blocks.select(F.col("block").alias("at"), F.col("row").alias("row2"),
                           F.col("vectors").alias("vectors2"))
    found = materialise(
        pairs.join(first, "block")
        .join(second, (F.col("block2") == F.col("at")) & (F.col("block") != F.col("block2")), "left")
        .repartition("block", "block2").select("row", "vectors", "row2", "vectors2")
        .mapInArrow(_compare(cosine, axes), "row long, links long, peer long"), "vector-links")
    counts = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.where("row <> peer").select("row", "peer"))
    placed = (rows.select("row", "vec_id").join(counts, "row", "left")
              .join(groups.withColumnRenamed("node", "row"), "row", "left")
              .withColumn("component", F.coalesce("component", "row")))
    smallest = (placed.where("n_links > 0").groupBy(F.col("component").alias("of"))
                .agg(F.min("vec_id").alias("component_id")))
    found_id = F.coalesce("component_id", "vec_id")
    return placed.join(smallest, F.col("component") == F.col("of"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        found_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == found_id, F.col("component_id").isNull()).alias("kept"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links of all document embeddings."""
    return link_vectors(table(spark, folder, "embeddings"))
