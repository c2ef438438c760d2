"""The whole tokenize job: read, keep declared columns, tokenize, write.

    result = run_tokenize_job(spark, TokenizeJob(
        source=Table(path="/data/posts"), destination=Table(path="/data/posts_tokens"),
        text_column="body", columns="post_id:integer, body:string"), lexicon, staging_root)

Options are checked on the driver before any data is read: the declaration,
the mode, both dispositions and the output column name. The source must hold
the text column and every declared column (letter case ignored). Rows whose
text is NULL are dropped and counted. The output has the declared columns in
order, each cast to its declared type (an ANSI cast: a value that does not fit
fails the job), and then the token array.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from morphspark.functions.declarations import OUTPUT_NAME_PATTERN, SPARK_TYPES, parse_declaration
from morphspark.operators.tokenize import TOKENS_TYPE, Mode, tokenize
from morphspark.sources.lexicon import CompiledLexicon, Lexicon
from morphspark.sources.tables import (CREATE_DISPOSITIONS, WRITE_DISPOSITIONS, Table, read,
                                       write_table)


class JobOptionError(ValueError):
    """An option is invalid; nothing was read or written."""


@dataclass(frozen=True)
class TokenizeJob:
    source: Table
    destination: Table
    text_column: str
    columns: str
    output_column: str | None = None
    mode: str | None = None
    create: str | None = None
    write: str | None = None


@dataclass(frozen=True)
class CheckedOptions:
    declared: list[tuple[str, str]]
    output_column: str
    mode: Mode
    create: str
    write: str


@dataclass(frozen=True)
class JobResult:
    rows_written: int
    null_text_rows: int


def check_options(job: TokenizeJob) -> CheckedOptions:
    """Validate and normalise the options (defaults for None, upper-cased
    names); raise JobOptionError naming the first problem."""
    try:
        declared = parse_declaration(job.columns)
    except ValueError as e:
        raise JobOptionError(str(e)) from None
    mode_name = (job.mode if job.mode is not None else "NORMAL").upper()
    if mode_name not in {m.value for m in Mode}:
        raise JobOptionError(f"unknown mode {job.mode!r}")
    create = (job.create if job.create is not None else "CREATE_IF_NEEDED").upper()
    if create not in CREATE_DISPOSITIONS:
        raise JobOptionError(f"unknown create disposition {job.create!r}")
    write = (job.write if job.write is not None else "WRITE_TRUNCATE").upper()
    if write not in WRITE_DISPOSITIONS:
        raise JobOptionError(f"unknown write disposition {job.write!r}")
    output = job.output_column if job.output_column is not None else "token"
    if not re.fullmatch(OUTPUT_NAME_PATTERN, output):
        raise JobOptionError(f"output column name {output!r} is not a plain identifier")
    if output.lower() in {name.lower() for name, _ in declared}:
        raise JobOptionError(f"output column {output!r} is also a declared column")
    if job.text_column is None:
        raise JobOptionError("the text column is missing")
    return CheckedOptions(declared, output, Mode(mode_name), create, write)


def selected_fields(declared: list[tuple[str, str]], text_column: str) -> list[str]:
    """The source columns to read: the declared ones, plus the text column if
    it is not declared (compared exactly)."""
    names = [name for name, _ in declared]
    return names + ([text_column] if text_column not in names else [])


def _resolve(df: DataFrame, name: str) -> str:
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise JobOptionError(f"the source has no column {name!r}")


def prepare_output(df: DataFrame, options: CheckedOptions, text_column: str,
                   lexicon: "Lexicon | CompiledLexicon",
                   observation: Observation | None = None,
                   tokenized: DataFrame | None = None) -> DataFrame:
    """The rows to write: declared columns cast to their types, then tokens.

    ``tokenized`` may supply the rows of ``df`` that have text, with tokens in the
    job's mode computed earlier as ``__tokens``."""
    text = _resolve(df, text_column)
    sources = {name: _resolve(df, name) for name, _ in options.declared}
    wanted = list(dict.fromkeys([sources[n] for n, _ in options.declared] + [text]))
    if tokenized is None:
        projected = df.select(*wanted)
        if observation is not None:
            projected = projected.observe(
                observation, F.count(F.when(F.col(text).isNull(), 1)).alias("null_text_rows"),
                F.count(F.when(F.col(text).isNotNull(), 1)).alias("rows_written"))
        tokenized = tokenize(projected, text, lexicon, options.mode, "__tokens")
    return tokenized.select(
        *[F.col(sources[name]).cast(spark_type).alias(name) for name, spark_type in options.declared],
        F.col("__tokens").alias(options.output_column))


def output_schema(options: CheckedOptions) -> T.StructType:
    """The columns that ``prepare_output`` gives for these options."""
    fields = [T.StructField(name, SPARK_TYPES[kind]) for name, kind in options.declared]
    return T.StructType([*fields, T.StructField(options.output_column, T.DataType.fromDDL(TOKENS_TYPE))])


def run_tokenize_job(spark: SparkSession, job: TokenizeJob, lexicon: "Lexicon | CompiledLexicon",
                     staging_root: str, source_df: DataFrame | None = None) -> JobResult:
    """Run the job and block until the destination is written.

    ``source_df`` may stand in for reading ``job.source`` (for example a
    filtered view of it)."""
    options = check_options(job)
    df = source_df if source_df is not None else read(spark, job.source)
    observation = Observation("tokenize_job")
    out = prepare_output(df, options, job.text_column, lexicon, observation)
    write_table(spark, out, job.destination, staging_root, options.create, options.write)
    metrics = observation.get
    return JobResult(int(metrics.get("rows_written", 0)), int(metrics.get("null_text_rows", 0)))


# ---- the job over a folder of tables ---------------------------------------------

POSTS_COLUMNS = "post_id:integer, revision:integer, channel:string, posted_at:timestamp"


def posts_job(folder: str, destination: Table, mode: str = "NORMAL", columns: str = POSTS_COLUMNS,
              text_column: str = "body", output_column: str = "token",
              create: str | None = None, write: str | None = None) -> TokenizeJob:
    """The job over the folder's ``ja_posts`` table."""
    return TokenizeJob(source=Table(path=f"{folder}/ja_posts.parquet"), destination=destination,
                       text_column=text_column, columns=columns, output_column=output_column,
                       mode=mode, create=create, write=write)


def run_into_new_folder(spark: SparkSession, folder: str, label: str, **options) -> DataFrame:
    """Run the posts job into a fresh Parquet folder under the session's
    checkpoint root and return the destination's rows."""
    from morphspark.plans.posts import lexicon
    from morphspark.session import new_work_dir
    work = new_work_dir(spark, label)
    destination = Table(path=f"{work}/destination")
    run_tokenize_job(spark, posts_job(folder, destination, **options), lexicon(spark, folder),
                     f"{work}/staging")
    return read(spark, destination)


def tokenize_table(spark: SparkSession, folder: str) -> DataFrame:
    """Defaults: NORMAL mode, output column ``token``, create or replace."""
    return run_into_new_folder(spark, folder, "tokenize-table")


def tokenize_table_search(spark: SparkSession, folder: str) -> DataFrame:
    """SEARCH mode, given in lower case (mode names ignore case)."""
    return run_into_new_folder(spark, folder, "tokenize-table-search", mode="search")


def tokenize_table_extended(spark: SparkSession, folder: str) -> DataFrame:
    """EXTENDED mode into ``body_tokens``, with the text column declared."""
    return run_into_new_folder(spark, folder, "tokenize-table-extended", mode="EXTENDED",
                               columns="post_id:integer, body:string", output_column="body_tokens")


def tokenize_numeric_column(spark: SparkSession, folder: str) -> DataFrame:
    """A numeric text column: reply_count is tokenized as its decimal text."""
    return run_into_new_folder(spark, folder, "tokenize-numeric", text_column="reply_count",
                               columns="post_id:integer, reply_count:integer")
