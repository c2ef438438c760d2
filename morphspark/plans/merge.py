"""Keep one tokenized row per key: the latest version, merged from new rows.

The merged table's state is the destination (one row per key whose latest
version has text: key, version, tokens) plus tombstones (key and version of
keys whose latest version has NULL text), so a re-delivered older version
never comes back after its key was deleted. Only the versions that win are
tokenized.

Without a table format that supports MERGE, a merge writes a new version
of the state folder; the destination a reader sees is the newest complete
version, and rerunning a merge with the same input yields the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morphspark.operators.tokenize import Mode, tokenize
from morphspark.session import written
from morphspark.sources.lexicon import CompiledLexicon, Lexicon

STATE_SCHEMA = ("post_id bigint, revision bigint, deleted boolean, "
                "token array<struct<surface_form:string,part_of_speech:string,base_form:string>>")


def empty_state(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STATE_SCHEMA)


def changed_rows(state: DataFrame, rows: DataFrame, lexicon: "Lexicon | CompiledLexicon",
                 key: str = "post_id", version: str = "revision", text: str = "body",
                 mode: "str | Mode" = Mode.NORMAL) -> DataFrame:
    """What merging ``rows`` (key, version, text) changes in ``state``: one row for each key with a newer version.

    Per key the highest version wins, stored or new; equal versions are the
    same version (repeats change nothing). A winning new version with NULL
    text becomes a tombstone. ``state`` may hold older rows of a key as well."""
    # Versions are compared in one aggregate. Stored rows win ties, and their tokens stay unread.
    incoming = rows.select(F.col(key).alias("post_id"), F.struct(
        F.col(version).cast("bigint").alias("revision"), F.lit(False).alias("stored"), F.col(text).alias("body")).alias("row"))
    stored = state.select("post_id", F.struct(
        "revision", F.lit(True).alias("stored"), F.lit(None).cast(rows.schema[text].dataType).alias("body")).alias("row"))
    winners = (incoming.unionByName(stored).groupBy("post_id").agg(F.max("row").alias("row"))
               .where(~F.col("row.stored")).select(
                   "post_id", "row.revision", F.col("row.body").isNull().alias("deleted"),
                   F.coalesce(F.col("row.body").cast("string"), F.lit("")).alias("body")))
    tokenized = tokenize(winners, "body", lexicon, mode, "token", ["post_id", "revision", "deleted"])
    return tokenized.withColumn("token", F.when(~F.col("deleted"), F.col("token")))


def newest_rows(rows: DataFrame) -> DataFrame:
    """The row of each key's highest version."""
    newest = F.max_by(F.struct("revision", "deleted", "token"), "revision")
    return rows.groupBy("post_id").agg(newest.alias("row")).select("post_id", "row.*")


def merge_latest(state: DataFrame, rows: DataFrame, lexicon: "Lexicon | CompiledLexicon",
                 key: str = "post_id", version: str = "revision", text: str = "body",
                 mode: "str | Mode" = Mode.NORMAL) -> DataFrame:
    """New state after merging ``rows`` (key, version, text) into ``state``; see ``changed_rows``.

    Only keys and versions are compared to find the stored rows that make way, so
    tokens of the others needn't be grouped again."""
    versions = state.select("post_id", "revision", F.col("revision").alias("stored")).unionByName(
        rows.select(F.col(key).alias("post_id"), F.col(version).alias("revision")), allowMissingColumns=True)
    outdated = (versions.groupBy("post_id").agg(F.max("revision").alias("newest"), F.min("stored").alias("stored"))
                .where(F.col("stored") < F.col("newest")).select(F.col("post_id").alias("outdated"), "newest"))
    kept = state.join(outdated, F.col("post_id").eqNullSafe(F.col("outdated"))
                      & (F.col("revision") < F.col("newest")), "left_anti")
    # Written on their own, so that all tasks tokenize, however many stored rows there are.
    changes = written(changed_rows(state, rows, lexicon, key, version, text, mode), "merge-changes")
    return kept.unionByName(changes)


def visible(state: DataFrame) -> DataFrame:
    """The destination rows: post_id, revision, token of keys not deleted."""
    return state.where(~F.col("deleted")).select("post_id", "revision", "token")
