"""The tokenize job over a raw feed of JSON lines, some of them damaged.

A sound line is one whole JSON object in which every declared column is missing,
null or of its declared type. Damaged lines are set aside as they came, each with
the reason, and the job runs over the rest.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from morphspark.plans.job import TokenizeJob, check_options, run_tokenize_job
from morphspark.sources.lexicon import CompiledLexicon, Lexicon
from morphspark.sources.tables import Table, read, remove_path, write_table

#: JSON types that a value of each Spark type may have. Binary values come as base64.
_JSON_TYPES = {"bigint": "BIGINT", "double": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "string": "STRING",
               "boolean": "BOOLEAN", "timestamp": "STRING", "binary": "STRING"}


@dataclass(frozen=True)
class FeedResult:
    rows_written: int
    null_text_rows: int
    damaged_lines: int


def _typed(value: Column, spark_type: str) -> Column:
    """The value of a JSON field in its declared type, or NULL if it doesn't fit."""
    if spark_type == "binary":
        typed = F.try_to_binary(F.try_variant_get(value, "$", "string"), F.lit("base64"))
    else:
        typed = F.try_variant_get(value, "$", spark_type)
    return F.when(F.schema_of_variant(value).rlike(f"^({_JSON_TYPES[spark_type]})$"), typed)


def read_feed(lines: DataFrame, declared: list[tuple[str, str]], text_col: str) -> DataFrame:
    """``line``, ``reason`` (NULL for a sound line) and ``post``: the declared
    columns in their types and the text as a string.

    ``lines`` has one column, ``value``. An empty line is damaged too. Field names
    are compared exactly.
    """
    # Spark's parsers stop where the first value ends. Anything after the line's object
    # is a fault, or another entry, either in brackets or as a field of an object.
    entries = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))), "$",
                                "array<map<string,variant>>")
    closed = F.json_object_keys(F.concat(F.lit('{"line":'), "value", F.lit("}"))).isNotNull()
    whole = F.coalesce((F.size(entries) == 1) & closed, F.lit(False))
    parsed = lines.select(F.col("value").alias("line"), F.when(whole, F.get(entries, F.lit(0))).alias("fields"))
    given = {name: F.try_element_at("fields", F.lit(name)) for name in [*dict(declared), text_col]}
    reason = F.when(F.col("fields").isNull(), "not one whole JSON object")
    for name, spark_type in declared:
        value = given[name]
        reason = reason.when(value.isNotNull() & ~F.is_variant_null(value) & _typed(value, spark_type).isNull(),
                             f"{name} is not of type {spark_type}")
    post = [_typed(given[name], spark_type).alias(name) for name, spark_type in declared]
    if text_col not in dict(declared):
        post.append(F.try_variant_get(given[text_col], "$", "string").alias(text_col))
    return parsed.select("line", reason.alias("reason"), F.struct(*post).alias("post"))


def run_feed_job(spark: SparkSession, job: TokenizeJob, lexicon: "Lexicon | CompiledLexicon",
                 quarantine: Table, staging_root: str) -> FeedResult:
    """Run the job over the text files at ``job.source.path``.

    Damaged lines replace the rows of ``quarantine`` (``line, reason``) before the
    job starts. The destination is written as by any other job: if the run fails,
    it stays as it was.
    """
    options = check_options(job)
    parsed = read_feed(spark.read.text(job.source.path), options.declared, job.text_column).withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line")))
    # Stored for the time of the run, so that each line is parsed once.
    path = f"{staging_root.rstrip('/')}/feed-{uuid.uuid4().hex}"
    try:
        parsed.write.parquet(path)
        feed = spark.read.schema(parsed.schema).parquet(path)
        write_table(spark, feed.where("reason is not null").select("line", "reason"), quarantine, staging_root)
        damaged = read(spark, quarantine).count()
        result = run_tokenize_job(spark, job, lexicon, staging_root,
                                  source_df=feed.where("reason is null").select("post.*"))
    finally:
        remove_path(spark, path)
    return FeedResult(result.rows_written, result.null_text_rows, damaged)
