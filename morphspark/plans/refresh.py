"""Keep a token table that is partitioned by date current.

Late rows and edits belong to dates that were written long ago. A refresh finds
the dates that newly arrived rows touch and writes those dates anew, from all
their rows; every other date keeps its files.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from morphspark.plans.analytics import utc_date
from morphspark.plans.job import CheckedOptions, prepare_output
from morphspark.sources.lexicon import CompiledLexicon, Lexicon
from morphspark.sources.tables import Table, replace_partitions

DATE_COLUMN = "posted_date"


@dataclass(frozen=True)
class RefreshResult:
    dates: list[date]
    rows_written: int
    null_text_rows: int


def refresh_dates(spark: SparkSession, source: DataFrame, arrived: Column, options: CheckedOptions,
                  text_column: str, lexicon: "Lexicon | CompiledLexicon", destination: Table,
                  time_column: str = "posted_at") -> RefreshResult:
    """Rewrite the UTC dates of ``time_column`` on which rows have ``arrived``.

    The destination gets the job's columns, of which ``time_column`` must be
    one, and ``posted_date``, its partitions. With ``arrived`` true for all rows
    and no destination yet, this builds the table. Rows without a time belong to
    no date and are left out. A run that fails changes nothing; a second run over
    the same rows writes the same rows.
    """
    day = utc_date(F.col(time_column))
    dates = sorted(r[0] for r in source.where(arrived & F.col(time_column).isNotNull()).select(day).distinct().collect())
    if not dates:
        return RefreshResult([], 0, 0)
    observation = Observation("refresh_dates")
    rows = prepare_output(source.where(day.isin(dates)), options, text_column, lexicon, observation)
    replace_partitions(spark, rows.withColumn(DATE_COLUMN, day), destination, DATE_COLUMN, [d.isoformat() for d in dates])
    counts = observation.get
    return RefreshResult(dates, int(counts.get("rows_written", 0)), int(counts.get("null_text_rows", 0)))
