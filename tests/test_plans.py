"""Physical plans: column pruning into the scan and the shuffles tokenization uses."""

import re

import pytest

from fixture_lexicon import fixture_lexicon
from morphspark.plans.job import check_options, prepare_output, TokenizeJob
from morphspark.sources.tables import Table


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def posts_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("plans") / "posts")
    # Made-up posts with more columns than the job declares.
    spark.createDataFrame(
        [(1, "猫は寿司", "news", 3.5, b"x"), (2, None, "qa", None, None)],
        "post_id bigint, body string, channel string, score double, attachment binary",
    ).write.parquet(path)
    return path


def test_job_reads_only_declared_and_text_columns(spark, posts_path):
    lexicon = fixture_lexicon(spark).compile()
    job = TokenizeJob(source=Table(path=posts_path), destination=Table(path="unused"),
                      text_column="body", columns="post_id:integer, channel:string")
    out = prepare_output(spark.read.parquet(posts_path), check_options(job), "body", lexicon)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", out._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    posts_reads = [s for s in schemas if "body" in s or "post_id" in s]
    assert posts_reads
    for s in posts_reads:
        names = {f.split(":")[0] for f in s.split(",")}
        assert names <= {"post_id", "channel", "body"}
        assert "score" not in names and "attachment" not in names
