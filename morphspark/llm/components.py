"""Connected components of links between integer ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from morphspark.llm.frames import materialise


class Forest:
    """Disjoint sets; the smallest member stands for each set."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, node: int) -> int:
        """The set's smallest member."""
        parent = self.parent
        top = node
        while (above := parent.get(top, top)) != top:
            top = above
        while (above := parent.get(node, node)) != top:
            parent[node], node = top, above
        return top

    def link(self, a: int, b: int) -> None:
        """Join the sets of two nodes."""
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def edges(self) -> Iterable[tuple[int, int]]:
        """(member, smallest member) for every other member."""
        return [(node, self.root(node)) for node in list(self.parent)]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forest = Forest()
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            forest.link(a, b)
    edges = forest.edges()
    yield pa.RecordBatch.from_arrays([pa.array([e[k] for e in edges], type=pa.int64())
                                      for k in (0, 1)], ["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every id in ``links`` (two id columns) that has a smaller peer.

    ``component`` is the smallest id that links reach. Each round first joins
    the links inside every partition, so an id has at most one link for each
    partition from then on, however many it began with. Then links that share
    an id are tied to its smallest peer, and every id moves to its peer's peer.
    It ends when all ids point straight at an id that points nowhere.
    """
    first, second = links.columns
    links = links.where(f"`{first}` is not null and `{second}` is not null").select(
        F.col(first).cast("long").alias("node"), F.col(second).cast("long").alias("root"))
    while True:
        near = links.mapInArrow(_contract, "node long, root long")
        near = materialise(near.groupBy("node").agg(F.min("root").alias("root"),
                                                    F.collect_set("root").alias("peers")), "links")
        above = near.select(F.col("node").alias("at"), F.col("root").alias("above"))
        moved = near.join(above, F.col("root") == F.col("at"), "left")
        moved = materialise(moved.select("node", F.coalesce("above", "root").alias("root"),
                                         F.col("root").alias("low"), "peers",
                                         F.col("above").isNotNull().alias("moved")), "links-moved")
        open_links = moved.where("moved or size(peers) > 1").limit(1).count()
        if not open_links:
            return moved.select("node", F.col("root").alias("component"))
        ties = moved.where("size(peers) > 1").select(F.explode("peers").alias("node"),
                                                     F.col("low").alias("root"))
        links = moved.select("node", "root").union(ties.where("node <> root"))
