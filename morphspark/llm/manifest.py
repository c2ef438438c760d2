"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

Leaves are ranked within their source, and every node is labelled with the
interval of leaf ranks that it covers. Levels are built upwards, so many
neighbouring nodes to a parent. On the way down, a node joins the parent of its
level's bucket whose interval contains its own. What the parent's interval holds
besides the node's are its siblings, and the parent hands on those of its own
ancestors. No join key ever has more rows than a parent has children, whatever a
source's share of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from morphspark.llm.frames import materialise, table

#: Children of a node.
FANOUT = 3
#: Columns that a leaf covers, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_NO_STEPS = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    """SHA-256 in lowercase hex."""
    return F.sha2(text, 256)


def leaf_digest(columns: list[Column]) -> Column:
    """A row's digest: each value behind its length in bytes, ``-`` for null."""
    def framed(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return digest(F.concat(*map(framed, columns)))


def ranked_leaves(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``tree``, ``low``, ``high`` and ``size``: each leaf's tree, interval and number of leaves.

    Leaves of one ``group`` value make a tree and are ranked by ``order`` from 0;
    trees are numbered in order of ``group``, null first. Rows are sorted by
    range; positions inside a range are then put together from the ranges' sizes.
    """
    keys = [F.asc_nulls_first(group), *[F.asc_nulls_first(c) for c in order]]
    place = F.monotonically_increasing_id()
    placed = materialise(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .select("*", place.alias("__place")), "ranked")
    part = F.shiftright("__place", 33)
    runs = placed.groupBy(F.col(group).alias("__group"), part.alias("__part")).agg(
        F.min("__place").alias("__first"), F.count("*").alias("__count"))
    parts = runs.groupBy(F.col("__part").alias("__p")).agg(F.sum("__count").alias("__rows"))
    ahead = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("__p", F.coalesce(F.sum("__rows").over(ahead), F.lit(0)).alias("__ahead"))
    tree = Window.partitionBy("__group")
    runs = (runs.join(parts, F.col("__part") == F.col("__p"))
            .withColumn("__at", F.col("__ahead") + F.col("__first").bitwiseAND(F.lit((1 << 33) - 1)))
            .select("__group", "__part", "__first", "__at", F.min("__at").over(tree).alias("tree"),
                    F.sum("__count").over(tree).alias("size")))
    low = F.col("__at") - F.col("tree") + F.col("__place") - F.col("__first")
    return (placed.join(runs, F.col(group).eqNullSafe(F.col("__group")) & (part == F.col("__part")))
            .withColumn("low", low).withColumn("high", low + 1)
            .drop("__group", "__part", "__first", "__at", "__place"))


def build_levels(leaves: DataFrame, fanout: int = FANOUT) -> tuple[list[DataFrame], DataFrame]:
    """The parents of each level from the bottom, and every tree's top node.

    ``leaves`` has ``tree, low, high, size, digest``. A parent also has its
    ``bucket`` and its ``children``. A tree ends at the level that leaves it one node.
    """
    nodes, levels, tops, width = leaves.select("tree", "low", "high", "size", "digest"), [], [], 1
    while True:
        tops.append(nodes.where("size = 1").select("tree", "digest"))
        open_nodes = nodes.where("size > 1")
        if open_nodes.isEmpty():
            break
        width *= fanout
        children = F.array_sort(F.collect_list(F.struct("low", "high", "digest")))
        parents = open_nodes.groupBy("tree", F.floor(F.col("low") / width).alias("bucket")).agg(
            children.alias("children"), F.min("low").alias("low"), F.max("high").alias("high"),
            F.ceil(F.max("size") / fanout).alias("size"))
        nodes = materialise(parents.withColumn("digest", digest(F.array_join("children.digest", ""))), "level")
        levels.append(nodes)
    top = tops[0]
    for more in tops[1:]:
        top = top.union(more)
    return levels, materialise(top, "tops")


def attach_ancestors(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame,
                     fanout: int = FANOUT) -> DataFrame:
    """Add ``steps`` to every leaf: the siblings before and after it and each ancestor, from below.

    ``tops`` has ``tree`` and the ``steps`` above each tree, and may have columns
    that all leaves of the tree get.
    """
    handed = [c for c in tops.columns if c not in ("tree", "steps")]
    above = tops.select("tree", F.lit(0).cast("long").alias("low"), "steps", *handed)
    for depth in range(len(levels), -1, -1):
        nodes = levels[depth - 1] if depth else leaves
        # A tree's top node takes what stands above the tree; a lower node asks its parent.
        top = above.select(F.col("tree").alias("__tree"), F.col("low").alias("__low"), F.col("steps").alias("__steps"),
                           *[F.col(c).alias(f"__{c}") for c in handed])
        inside = nodes.drop("children", "bucket") if depth else nodes
        whole = inside.where("size = 1").join(
            tops.select(F.col("tree").alias("__tree"), "steps", *handed), F.col("tree") == F.col("__tree")).drop("__tree")
        if depth == len(levels):
            above = whole
            continue
        parent = levels[depth].select(F.col("tree").alias("__in"), F.col("low").alias("__from"),
                                      F.col("high").alias("__to"), F.col("bucket").alias("__bucket"), "children")
        parent = parent.join(top, (F.col("__in") == F.col("__tree")) & (F.col("__from") == F.col("__low")))
        joined = inside.where("size > 1").join(
            parent, (F.col("tree") == F.col("__in")) & (F.floor(F.col("low") / fanout ** (depth + 1)) == F.col("__bucket"))
            & (F.col("__from") <= F.col("low")) & (F.col("high") <= F.col("__to")))
        before = F.filter("children", lambda c: c["high"] <= F.col("low"))
        after = F.filter("children", lambda c: c["low"] >= F.col("high"))
        step = F.struct(F.array_join(before["digest"], "").alias("before"),
                        F.array_join(after["digest"], "").alias("after"))
        lower = joined.select(*inside.columns, F.concat(F.array(step), F.col("__steps")).alias("steps"),
                              *[F.col(f"__{c}").alias(c) for c in handed])
        above = whole.select(*lower.columns).union(lower)
    return above


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to with its siblings."""
    return F.aggregate(steps, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def prove(rows: DataFrame, group: str, order: list[str], leaf: str = "leaf", fanout: int = FANOUT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps`` to rows that have a ``leaf`` digest.

    Each value of ``group`` has a tree, whose leaves come in order of ``order``
    and then of the digest. The trees' roots are the leaves of one more tree, in
    order of ``group``, null first. Repeated rows are leaves of their own; a null
    in ``order`` comes first. Without rows there is no root. All other columns
    stay, but those with the three new names.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "steps")]
    keys = [f"by{i}" for i in range(len(order))]
    named = rows.select(F.struct(*[F.col(c) for c in kept]).alias("row"), F.col(group).alias("group"),
                        *[F.col(c).alias(k) for c, k in zip(order, keys)], F.col(leaf).alias("digest"))
    leaves = materialise(ranked_leaves(named, "group", [*keys, "digest"]).drop("group", *keys), "leaves")
    levels, tops = build_levels(leaves, fanout)
    subroots = materialise(ranked_leaves(
        tops.select(F.lit(0).alias("all"), F.col("tree").alias("of"), "digest"), "all", ["of"]), "subroots")
    upper, root = build_levels(subroots, fanout)
    above = attach_ancestors(subroots, upper, root.select(
        "tree", F.array().cast(_NO_STEPS).alias("steps"), F.col("digest").alias("root")), fanout)
    above = materialise(above.select(F.col("of").alias("tree"), "steps", "root", F.col("digest").alias("subroot")),
                        "above")
    return attach_ancestors(leaves, levels, above, fanout).select("row.*", "subroot", "root", "steps")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf, roots and proof, and whether a tampered text is found out.

    Texts of every other document lose their line feeds, to show that the proof
    then leads to another root.
    """
    docs = table(spark, folder, "documents").select(*LEAF_COLUMNS)
    others = [F.col(c) for c in LEAF_COLUMNS[:-1]]
    chosen = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))
    changed = chosen & F.contains("text", F.lit("\n"))
    rows = docs.select("doc_id", "source", leaf_digest([*others, F.col("text")]).alias("leaf"),
                       F.when(changed, leaf_digest([*others, F.replace("text", F.lit("\n"), F.lit(""))])).alias("changed"))
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    proven = prove(rows, "source", ["doc_id"]).withColumn(
        "folded_root", fold(F.coalesce("changed", "leaf"), F.col("steps")))
    return proven.select("doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
