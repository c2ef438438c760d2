"""Reading sources and writing destinations under create and write dispositions.

A table is named either by a catalog name (``Table("db.posts")``) or by a
path and file format (``Table(path="/data/posts", fmt="parquet")``).

Dispositions, checked independently:

* create: ``CREATE_IF_NEEDED`` (default) makes a missing destination;
  ``CREATE_NEVER`` fails if it is missing, and creates nothing.
* write: ``WRITE_TRUNCATE`` (default) replaces rows and schema;
  ``WRITE_APPEND`` adds rows to a destination whose columns (names, types,
  order) match; ``WRITE_EMPTY`` writes only into a destination without rows.

The result is computed completely into a staging location before the
destination is touched, so a failed computation leaves the destination as it
was. Publishing to a Parquet folder on the file system that also holds the staging
folder moves the staged files into place. For other destinations they are copied,
which reads finished files only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CREATE_DISPOSITIONS = ("CREATE_IF_NEEDED", "CREATE_NEVER")
WRITE_DISPOSITIONS = ("WRITE_TRUNCATE", "WRITE_APPEND", "WRITE_EMPTY")


class DispositionError(RuntimeError):
    """The destination's state forbids the write; nothing was changed."""


@dataclass(frozen=True)
class Table:
    name: str | None = None
    path: str | None = None
    fmt: str = "parquet"
    schema: T.StructType | None = None   # read files under this schema, no inference

    def __post_init__(self):
        if (self.name is None) == (self.path is None):
            raise ValueError("a table has exactly one of a catalog name or a path")

    def __str__(self) -> str:
        return self.name if self.name is not None else f"{self.fmt}:{self.path}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder."""
    fs, hpath = _hadoop_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created itself (staging output)."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def exists(spark: SparkSession, table: Table) -> bool:
    if table.name is not None:
        return spark.catalog.tableExists(table.name)
    return path_exists(spark, table.path)


def read(spark: SparkSession, table: Table) -> DataFrame:
    if table.name is not None:
        return spark.read.table(table.name)
    reader = spark.read.format(table.fmt)
    if table.schema is not None:
        reader = reader.schema(table.schema)
    return reader.load(table.path)


def has_rows(spark: SparkSession, table: Table) -> bool:
    return not read(spark, table).isEmpty()


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    def shape(s: T.StructType):
        return [(f.name.lower(), f.dataType.simpleString()) for f in s.fields]
    return shape(a) == shape(b)


def check_state(destination: Table, current: "T.StructType | None", filled: Callable[[], bool],
                schema: T.StructType, create: str, write: str) -> None:
    """Raise DispositionError if a destination with the columns ``current`` (None: it
    doesn't exist) must not take rows of ``schema``; ``filled`` says whether it has rows."""
    if current is None and create == "CREATE_NEVER":
        raise DispositionError(f"destination {destination} does not exist and the create "
                               "disposition is CREATE_NEVER")
    if current is not None and write == "WRITE_EMPTY" and filled():
        raise DispositionError(f"destination {destination} has rows and the write disposition "
                               "is WRITE_EMPTY")
    if current is not None and write == "WRITE_APPEND" and not _same_columns(current, schema):
        raise DispositionError(f"destination {destination} has columns "
                               f"{current.simpleString()}, the job writes {schema.simpleString()}")


def check_dispositions(spark: SparkSession, destination: Table, schema: T.StructType,
                       create: str, write: str) -> bool:
    """Raise DispositionError if the write must not happen; return whether the
    destination exists."""
    present = exists(spark, destination)
    current = read(spark, destination).schema if present else None
    check_state(destination, current, lambda: has_rows(spark, destination), schema, create, write)
    return present


def _rename(spark: SparkSession, kind: str, old: str, new: str) -> None:
    """Rename a folder or a catalog table; fails if it can't."""
    if kind == "table":
        spark.sql(f"ALTER TABLE {old} RENAME TO {new}")
        return
    fs, source = _hadoop_path(spark, old)
    if not fs.rename(source, _hadoop_path(spark, new)[1]):
        raise OSError(f"could not rename {old} to {new}")


def _movable(spark: SparkSession, staging: str, destination: Table) -> bool:
    """Whether staged files can become the destination's own without a copy."""
    return (destination.path is not None and destination.fmt == "parquet"
            and _hadoop_path(spark, staging)[0].getUri() == _hadoop_path(spark, destination.path)[0].getUri())


def _move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder's data files, whose names are unique, into another; all or none."""
    moved = []
    try:
        for name in list_folder(spark, source):
            if not name.startswith(("_", ".")):
                _rename(spark, "path", f"{source}/{name}", f"{target}/{name}")
                moved.append(name)
    except Exception:
        for name in moved:
            _rename(spark, "path", f"{target}/{name}", f"{source}/{name}")
        raise


def _replace(spark: SparkSession, staging: str, destination: Table, run: str,
             present: bool) -> None:
    """Have the result beside the destination or in staging, then swap the two by renaming.

    The replaced data keeps its own name, ending in ``_replaced_`` and the run,
    so nothing is lost whatever step fails.
    """
    kind = "path" if destination.name is None else "table"
    place = (destination.path or destination.name).rstrip("/")
    new, old = f"{place}_new_{run}", f"{place}_replaced_{run}"
    if kind == "table":
        spark.read.parquet(staging).write.mode("errorifexists").saveAsTable(new)
    elif _movable(spark, staging, destination):
        new = staging
        fs, parent = _hadoop_path(spark, place)
        fs.mkdirs(parent.getParent())
    else:
        spark.read.parquet(staging).write.mode("errorifexists").format(destination.fmt).save(new)
    if present:
        _rename(spark, kind, place, old)
    try:
        _rename(spark, kind, new, place)
    except Exception:
        if present:
            _rename(spark, kind, old, place)
        raise


def write_table(spark: SparkSession, df: DataFrame, destination: Table, staging_root: str,
                create: str = "CREATE_IF_NEEDED", write: str = "WRITE_TRUNCATE") -> None:
    """Compute ``df`` into a fresh staging folder, then publish it to the
    destination according to the dispositions (checked before computing and
    again before publishing). If publishing fails, the destination is as it was
    and the staged result stays in the staging folder."""
    if create not in CREATE_DISPOSITIONS:
        raise ValueError(f"unknown create disposition {create!r}")
    if write not in WRITE_DISPOSITIONS:
        raise ValueError(f"unknown write disposition {write!r}")
    check_dispositions(spark, destination, df.schema, create, write)
    run = uuid.uuid4().hex
    staging = f"{staging_root.rstrip('/')}/staging-{run}"
    try:
        df.write.mode("errorifexists").parquet(staging)
        present = check_dispositions(spark, destination, df.schema, create, write)
    except Exception:
        remove_path(spark, staging)
        raise
    if not present or write == "WRITE_TRUNCATE":
        _replace(spark, staging, destination, run, present)
    elif destination.name is not None:
        spark.read.parquet(staging).write.mode("append").saveAsTable(destination.name)
    elif _movable(spark, staging, destination):
        _move_files(spark, staging, destination.path.rstrip("/"))
    else:
        spark.read.parquet(staging).write.mode("append").format(destination.fmt).save(destination.path)
    remove_path(spark, staging)


def replace_partitions(spark: SparkSession, df: DataFrame, destination: Table, column: str,
                       values: list[str]) -> None:
    """Replace the partitions ``column=value`` of a folder with the rows of ``df``.

    The rows are computed completely beside the partitions, in a folder that
    readers don't see, and then moved into place one partition at a time. If
    computing or moving fails, every partition is as it was. A value without rows
    loses its partition; other partitions' files aren't touched. Replaced files
    stay in a hidden folder of the destination, ``_replaced_`` and the run.
    """
    run = uuid.uuid4().hex
    place = destination.path.rstrip("/")
    new, old = f"{place}/_new_{run}", f"{place}/_replaced_{run}"
    moved: list[tuple[str, str]] = []

    def move(source: str, target: str) -> None:
        _hadoop_path(spark, target)[0].mkdirs(_hadoop_path(spark, target.rsplit("/", 1)[0])[1])
        _rename(spark, "path", source, target)
        moved.append((source, target))

    try:
        df.hint("rebalance", column).write.partitionBy(column).format(destination.fmt).save(new)
        for value in values:
            part = f"{column}={value}"
            if path_exists(spark, f"{place}/{part}"):
                move(f"{place}/{part}", f"{old}/{part}")
            if path_exists(spark, f"{new}/{part}"):
                move(f"{new}/{part}", f"{place}/{part}")
    except Exception:
        for source, target in reversed(moved):
            _rename(spark, "path", target, source)
        raise
    finally:
        remove_path(spark, new)
