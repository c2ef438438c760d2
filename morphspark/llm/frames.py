"""Shared steps of the corpus operators: input columns, work tables, running totals."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from morphspark.session import new_work_dir
from morphspark.sources.tables import remove_path

WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text that one Arrow batch hands to Python, so that long texts don't pile up there.
BATCH_BYTES = 4 << 20
#: Buckets into which a group's rows are dealt before they are numbered.
BUCKETS = 1024
#: Folders of the tables that this process has written.
_FOLDERS: WeakKeyDictionary = WeakKeyDictionary()


def bound_batches(spark: SparkSession) -> SparkSession:
    """Limit what one Arrow batch holds by bytes, not by rows alone.

    Shuffle files go as soon as the query that wrote them ends; what later steps
    need is in work tables.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return spark


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return bound_batches(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialise(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame to the cluster's shared work folder and read it back.

    The copy ends the lineage, so a lost executor costs one read and not the
    steps before. It stays in the folder, as results may still be reading it.
    """
    spark = bound_batches(frame.sparkSession)
    path = new_work_dir(spark, label)
    frame.write.parquet(path)
    out = spark.read.schema(frame.schema).parquet(path)
    _FOLDERS[out] = path
    return out


def discard(stored: DataFrame) -> None:
    """Delete a table that ``materialise`` has returned, once nothing reads it any more."""
    remove_path(stored.sparkSession, _FOLDERS.pop(stored))


def running_start(frame: DataFrame, group: list[str], order: list[str], size: Column,
                  name: str, ties: str | None = None) -> DataFrame:
    """Add the sum of ``size`` over the rows that come before, within each group.

    Rows come in order of a hash of ``order``, and those that agree in it by
    ``ties``. They are dealt into buckets by that hash; each bucket is summed on
    its own and the buckets' totals are summed next, so a group of any size is
    spread over many tasks.
    """
    mixed = frame.withColumn("__h", F.xxhash64(*order)).withColumn("__size", size)
    mixed = mixed.withColumn("__bucket", F.pmod(F.shiftright("__h", 20), F.lit(BUCKETS)))
    totals = mixed.groupBy(*group, "__bucket").agg(F.sum("__size").alias("__total"))
    before = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = totals.select(*[F.col(g).alias(f"__g{i}") for i, g in enumerate(group)],
                           F.col("__bucket").alias("__b"),
                           F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy(*group, "__bucket").orderBy(
        "__h", *order, *([ties] if ties else [])).rowsBetween(Window.unboundedPreceding, -1)
    mixed = mixed.withColumn("__in", F.coalesce(F.sum("__size").over(inside), F.lit(0)))
    match = F.col("__bucket") == F.col("__b")
    for i, g in enumerate(group):
        match &= F.col(g).eqNullSafe(F.col(f"__g{i}"))
    return (mixed.join(totals, match)
            .withColumn(name, (F.col("__offset") + F.col("__in")).cast("long"))
            .drop("__h", "__size", "__bucket", "__b", "__offset", "__in",
                  *[f"__g{i}" for i in range(len(group))]))
