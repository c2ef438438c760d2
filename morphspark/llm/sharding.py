"""Shards of nearly equal bytes by Karmarkar-Karp differencing.

Documents with equal texts form a group that stays together. A partial
partition holds one load per shard. Differencing takes the two partial
partitions with the largest spread and adds the heaviest loads of one to the
lightest of the other, until one partition is left. Each batch of groups in a
task does this on its own; the batches' partitions, one row each, are then
combined the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from morphspark.llm.frames import materialise, running_start, table

#: Shards of the production corpus.
SHARDS = 24
#: Bytes that a record takes beside its text.
RECORD_BYTES = 8


def difference(loads: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (each a load per shard) into one.

    Returns the final loads and, for each input partition, the shard that each
    of its places went to.
    """
    shards = len(loads[0])
    orders: list = []
    heap = []
    for i, load in enumerate(loads):
        order = np.argsort(-load, kind="stable")
        ordered = load[order]
        orders.append(order)
        heap.append((float(ordered[-1] - ordered[0]), i, ordered))
    heapq.heapify(heap)
    joined: list[tuple[int, int, np.ndarray]] = []
    node = len(loads)
    while len(heap) > 1:
        _, a, heavy = heapq.heappop(heap)
        _, b, light = heapq.heappop(heap)
        total = heavy + light[::-1]
        order = np.argsort(-total, kind="stable")
        total = total[order]
        joined.append((a, b, order))
        heapq.heappush(heap, (float(total[-1] - total[0]), node, total))
        node += 1
    place = {heap[0][1]: np.arange(shards)}
    out = np.empty((len(loads), shards), dtype=np.int32)
    for k in range(len(joined) - 1, -1, -1):
        a, b, order = joined[k]
        went = np.empty(shards, dtype=np.int64)
        went[order] = place.pop(len(loads) + k)
        place[a], place[b] = went, went[::-1]
    for i, order in enumerate(orders):
        out[i, order] = place[i]
    return heap[0][2], out


def _deal_groups(shards: int):
    """Spread each batch of groups over local shards, and report the local loads."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = batch.column("size").to_numpy()
            items = np.zeros((len(sizes), shards))
            items[:, 0] = sizes
            loads, went = difference(list(items))
            run = batch.column("text_key")[0].as_py()
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), pa.array([run] * len(sizes)), pa.array(went[:, 0]),
                 pa.array([loads.tolist()] + [None] * (len(sizes) - 1), type=pa.list_(pa.float64()))],
                ["text_key", "run", "place", "loads"])
    return deal


def balance_bytes(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard for each group (``text_key`` unique, ``size``): ``text_key, shard``.

    Only one row per differencing run reaches the Spark driver: its loads.
    """
    dealt = materialise(groups.select("text_key", "size").mapInArrow(
        _deal_groups(shards), "text_key binary, run binary, place int, loads array<double>"),
        "shard-runs")
    runs = dealt.where("loads is not null").select("run", "loads").orderBy("run").collect()
    if not runs:
        return dealt.select("text_key", F.col("place").alias("shard"))
    final = difference([np.array(r["loads"]) for r in runs])[1]
    moves = groups.sparkSession.createDataFrame(
        [(r["run"], p, int(s)) for r, row in zip(runs, final) for p, s in enumerate(row)],
        "run binary, place int, shard int")
    return dealt.join(moves, ["run", "place"]).select("text_key", "shard")


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Place every document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    The law is ``bytes``: shard sizes are as equal as whole groups allow, and
    documents with equal texts share a shard. ``size`` is the text's UTF-8 bytes
    and the record's own. A null text counts as one text of no bytes, apart from
    the empty text, with a null checksum. ``slot`` numbers a shard's documents
    from 0. ``grown_shard`` is null, as this law gives new places on growth.
    """
    text = F.col(text_column)
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b"")).alias("text_key"))
    rows = materialise(rows, "shard-sizes")
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("size"))
    placed = balance_bytes(groups, shards).withColumnRenamed("text_key", "key")
    placed = rows.join(placed, F.col("text_key") == F.col("key")).drop("key", "text_key")
    placed = running_start(placed, ["shard"], ["doc_id", "text_crc32", "size"], F.lit(1), "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The production shards of the whole corpus."""
    return shard_documents(table(spark, folder, "documents"))
