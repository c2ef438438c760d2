"""Document lengths from flat token files that have no index.

A file holds token ids of fixed width, one document after another, each
followed by a separator id. Files are read in blocks, so one large file is
spread over many tasks. Each block is compared with the separator as one
array. A prefix scan over the blocks of a file then gives each block the number
of documents and the last separator before it, which completes the documents
that run over block boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from morphspark.llm.frames import bound_batches, materialise

#: Bytes of a file that a task holds at a time.
BLOCK_BYTES = 8 << 20


def write_token_files(encoded: DataFrame, path: str, separator: int, ids_column: str = "ids") -> None:
    """Write documents' token ids (below 65,536) as flat little-endian 16-bit files.

    A null list is written as a document without tokens.
    """
    def pack(ids: pa.Array) -> pa.Array:
        values = ids.flatten().to_numpy(zero_copy_only=False).astype("<u2").tobytes()
        ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()]) * 2
        return pa.Array.from_buffers(pa.binary(), len(ids), [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])

    # Spark's text writer puts the bytes of each value and then the line separator.
    mark = separator.to_bytes(2, "little").decode("latin-1")
    (encoded.select(F.arrow_udf(pack, "binary")(F.col(ids_column)).cast("string").alias("value"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", mark).text(path))


def _find_separators(separator: int, width: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(block["file"].replace("file:/", "file:///", 1)
                                                     if block["file"][5:8] != "///" else block["file"])
                with store.open_input_file(path) as data:
                    raw = data.read_at(block["size"], block["offset"])
                ids = np.frombuffer(raw, dtype=f"<u{width}", count=len(raw) // width)
                ends = np.flatnonzero(ids == separator) + block["offset"] // width
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["file"]]), pa.array([block["offset"]]),
                     pa.array([ends], type=pa.list_(pa.int64()))], ["file", "offset", "ends"])
    return find


def count_tokens(spark: SparkSession, path: str, separator: int, width: int = 2,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents of all files in a folder: ``file, document, start, n_tokens, closed``.

    ``document`` counts from 0 in each file, and ``start`` is its first token's
    place. Separators aren't counted as tokens. Tokens after the last separator
    are a document that is not ``closed``. Two separators in a row hold a
    document of no tokens. An empty file has no documents, and a last id that is
    cut off is ignored. The folder must be in a store that Arrow opens too, such
    as a shared disk, HDFS or an object store.
    """
    bound_batches(spark)
    files = (spark.read.format("binaryFile").load(path)
             .select(F.col("path").alias("file"), (F.col("length") - F.col("length") % width).alias("bytes"))
             .where("bytes > 0"))
    step = block_bytes - block_bytes % width
    blocks = files.select("file", "bytes", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(step).cast("long"))).alias("offset"))
    size = F.least(F.lit(step), F.col("bytes") - F.col("offset"))
    found = materialise(
        blocks.select("file", "offset", size.alias("size")).repartition("file", "offset")
        .mapInArrow(_find_separators(separator, width), "file string, offset long, ends array<long>"),
        "separators")
    before = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    summary = (found.select("file", "offset", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
               .select(F.col("file").alias("of"), F.col("offset").alias("at"),
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
                       F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous")))
    joined = found.where(F.size("ends") > 0).join(
        summary, (F.col("file") == F.col("of")) & (F.col("offset") == F.col("at")))
    begins = F.concat(F.array("previous"), F.slice("ends", 1, F.size("ends") - 1))
    closed = joined.select("file", "earlier", F.posexplode(F.arrays_zip(
        begins.alias("begin"), F.col("ends").alias("end")))).select(
        "file", (F.col("earlier") + F.col("pos")).alias("document"), (F.col("col.begin") + 1).alias("start"),
        (F.col("col.end") - F.col("col.begin") - 1).alias("n_tokens"), F.lit(True).alias("closed"))
    ends = found.groupBy(F.col("file").alias("of")).agg(
        F.sum(F.size("ends")).alias("document"), F.coalesce(F.max(F.array_max("ends")), F.lit(-1)).alias("last"))
    rest = F.floor(F.col("bytes") / width) - F.col("last") - 1
    left = files.join(ends, F.col("file") == F.col("of")).where(rest > 0).select(
        "file", "document", (F.col("last") + 1).alias("start"), rest.alias("n_tokens"), F.lit(False).alias("closed"))
    return closed.union(left)
