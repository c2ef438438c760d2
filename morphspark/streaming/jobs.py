"""Structured Streaming versions of the jobs.

Tokenization needs aggregations and joins that a streaming plan cannot hold
before its sink, so each job processes micro-batches with ``foreachBatch``:
every batch is an ordinary DataFrame, tokenized with the batch code.
Exactly-once results come from the streaming checkpoint (which batch ids
were committed) together with writes that are idempotent per batch id:

* ``tokenize_stream``: each batch writes its rows into its own folder
  ``batch=<id>`` of the destination (overwrite), so a replayed batch replaces
  its own output instead of adding it twice.
* ``upsert_stream`` and ``hourly_counts_stream``: each batch writes only what it
  changes, under its id, and a replay writes the same again. Every so many
  batches the changes are folded into one full table. Readers combine the newest
  full table with the changes after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from morphspark.plans import analytics as A
from morphspark.plans.job import CheckedOptions, JobResult, prepare_output
from morphspark.plans.merge import STATE_SCHEMA, changed_rows, newest_rows
from morphspark.operators.tokenize import Mode, explode_tokens, tokenize
from morphspark.sources.lexicon import CompiledLexicon, Lexicon
from morphspark.sources.tables import list_folder, path_exists


#: Batches after which changes are folded into a full table.
FOLD_EVERY = 20


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def tokenize_stream(stream: DataFrame, options: CheckedOptions, text_column: str,
                    lexicon: "Lexicon | CompiledLexicon", destination: str, checkpoint: str,
                    available_now: bool = True,
                    report: "Callable[[int, JobResult], None] | None" = None) -> StreamingQuery:
    """Append each batch's tokenized rows to ``destination`` (a Parquet
    folder with one ``batch=<id>`` folder per micro-batch).

    ``report`` gets each batch's id with its rows written and the rows dropped
    for a NULL text. A batch that is replayed after a stop reports again under
    the same id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        observation = Observation(f"tokenize_batch_{batch_id}")
        out = prepare_output(batch, options, text_column, lexicon, observation)
        out.write.mode("overwrite").parquet(f"{destination}/batch={batch_id}")
        if report:
            counts = observation.get
            report(batch_id, JobResult(int(counts.get("rows_written", 0)), int(counts.get("null_text_rows", 0))))
    return _start(stream, handle, checkpoint, available_now, "tokenize_stream")


def read_appended(spark: SparkSession, destination: str) -> DataFrame:
    """The rows of a ``tokenize_stream`` destination, without the batch column."""
    df = spark.read.parquet(destination)
    return df.drop("batch")


def _state_folders(spark: SparkSession, root: str, before: int) -> list[str]:
    """The newest full table from before a batch, and the changes between the two."""
    if not path_exists(spark, root):
        return []
    names = [n.split("-") for n in list_folder(spark, root) if n.startswith(("changes-", "full-"))]
    found = []
    # A batch's full table holds its changes, and comes first.
    for number, kind in sorted(((int(number), kind) for kind, number in names), reverse=True):
        path = f"{root}/{kind}-{number}"
        if number < before and path_exists(spark, f"{path}/_SUCCESS"):
            found.append(path)
            if kind == "full":
                break
    return found


def _read_state(spark: SparkSession, root: str, schema: str, before: int = 1 << 62) -> DataFrame:
    """All stored rows from before a batch, not yet combined."""
    folders = _state_folders(spark, root, before)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _store_changes(changes: DataFrame, root: str, batch_id: int, schema: str,
                   combine: Callable[[DataFrame], DataFrame]) -> None:
    spark = changes.sparkSession
    changes.write.mode("overwrite").parquet(f"{root}/changes-{batch_id}")
    full = f"{root}/full-{batch_id}"
    if (batch_id + 1) % FOLD_EVERY == 0 and not path_exists(spark, f"{full}/_SUCCESS"):
        combine(_read_state(spark, root, schema, batch_id + 1)).write.mode("overwrite").parquet(full)


def upsert_stream(stream: DataFrame, lexicon: "Lexicon | CompiledLexicon", state_root: str,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch of (post_id, revision, body) into a per-post state,
    newest revision winning (see ``morphspark.plans.merge``)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = _read_state(spark, state_root, STATE_SCHEMA, batch_id)
        _store_changes(changed_rows(state, batch, lexicon), state_root, batch_id, STATE_SCHEMA, newest_rows)
    return _start(stream, handle, checkpoint, available_now, "upsert_stream")


def current_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The newest row of every post so far, deleted ones included."""
    return newest_rows(_read_state(spark, state_root, STATE_SCHEMA))


COUNTS_SCHEMA = "hour timestamp, lemma string, occurrences bigint"


def _total_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour", "lemma").agg(F.sum("occurrences").cast("bigint").alias("occurrences"))


def hourly_counts_stream(stream: DataFrame, lexicon: "Lexicon | CompiledLexicon",
                         state_root: str, checkpoint: str, text: str = "body",
                         time_col: str = "posted_at", available_now: bool = True) -> StreamingQuery:
    """Maintain noun counts per (hour posted, lemma). A late row adds to the
    hour it was posted in, however late it arrives."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        nested = tokenize(batch, text, lexicon, Mode.NORMAL, "token", [time_col])
        counts = A.hourly_term_counts(explode_tokens(nested, "token", [time_col]), time_col)
        _store_changes(counts, state_root, batch_id, COUNTS_SCHEMA, _total_counts)
    return _start(stream, handle, checkpoint, available_now, "hourly_counts_stream")


def current_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Noun counts of all batches so far."""
    return _total_counts(_read_state(spark, state_root, COUNTS_SCHEMA))
