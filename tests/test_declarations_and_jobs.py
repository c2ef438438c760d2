"""Column declarations, request validation, and the job's dispositions."""

import uuid

import pytest
from pyspark.sql import functions as F

from fixture_lexicon import fixture_lexicon
from morphspark.functions.declarations import DeclarationError, declared_columns, parse_declaration
from morphspark.plans.job import JobOptionError, TokenizeJob, check_options, run_tokenize_job
from morphspark.sources.tables import DispositionError, Table, read

SPECS = [
    ("id:integer,name:string,height:float", [("id", "bigint"), ("name", "string"), ("height", "double")]),
    ("id:integer, name: string,   height :float", [("id", "bigint"), ("name", "string"), ("height", "double")]),
    ("a:INTEGER,b:bytes,c:boolean,d:timestamp,", [("a", "bigint"), ("b", "binary"), ("c", "boolean"), ("d", "timestamp")]),
    ("a:string,b:integer,a:float", [("a", "double"), ("b", "bigint")]),
    ("a:string:nullable", [("a", "string")]),
    ("\ta:string ", [("a", "string")]),
    ("", None), (",a:string", None), ("a:string,,b:string", None), ("a", None), (":string", None),
    ("a:int64", None), ("a:interger", None), ("a:date", None), ("a:string, ", None), (",,,", None),
]


@pytest.mark.parametrize("spec,expected", SPECS)
def test_parse_declaration(spec, expected):
    if expected is None:
        with pytest.raises(DeclarationError):
            parse_declaration(spec)
    else:
        assert parse_declaration(spec) == expected


def test_spark_parser_agrees_with_driver_parser(spark):
    rows = [(i, spec) for i, (spec, _) in enumerate(SPECS)]
    df = spark.createDataFrame(rows, "request_id bigint, columns_spec string")
    got = {}
    for r in declared_columns(df).collect():
        got.setdefault(r.request_id, []).append((r.position, r.column_name, r.spark_type))
    for i, (spec, expected) in enumerate(SPECS):
        if expected is None:
            assert i not in got, spec
        else:
            assert [(n, t) for _, n, t in sorted(got[i])] == expected, spec


def test_spark_parser_on_submitted_requests(spark, small_folder):
    requests = spark.read.parquet(f"{small_folder}/tokenize_requests.parquet")
    got = {}
    for r in declared_columns(requests).collect():
        got.setdefault(r.request_id, []).append((r.position, r.column_name, r.spark_type))
    for r in requests.collect():
        try:
            want = parse_declaration(r.columns_spec)
        except DeclarationError:
            assert r.request_id not in got
            continue
        assert [(n, t) for _, n, t in sorted(got[r.request_id])] == want


def request_rows(spark):
    # Made-up requests covering each check in order.
    rows = [
        (1, "body", "a:string", None, None, None, None),
        (2, "body", "a:strin", None, None, None, None),
        (3, "body", "a:string", None, " search", None, None),
        (4, "body", "a:string", None, "search", "create_always", None),
        (5, "body", "a:string", None, None, None, "WRITE_ONCE"),
        (6, "body", "a:string", "A", None, None, None),
        (7, "body", "a:string", "9x", None, None, None),
        (8, None, "a:string", "tok", "extended", "create_never", "write_empty"),
        (9, "body", "x:string,body:string", "", None, None, None),
    ]
    return spark.createDataFrame(rows, "request_id bigint, text_column string, columns_spec string, "
                                       "output_column string, mode string, create_disposition string, "
                                       "write_disposition string")


@pytest.fixture(scope="module")
def lexicon(spark):
    return fixture_lexicon(spark).compile()


@pytest.fixture()
def source(spark, tmp_path):
    # Made-up posts: a NULL text, an empty text and a repeated row.
    rows = [(1, "猫は寿司", "a"), (2, None, "b"), (3, "", "c"), (1, "猫は寿司", "a")]
    path = str(tmp_path / f"src-{uuid.uuid4().hex}")
    spark.createDataFrame(rows, "id bigint, body string, tag string").write.parquet(path)
    return Table(path=path)


def run(spark, lexicon, source, dest, tmp_path, **options):
    job = TokenizeJob(source=source, destination=dest, text_column="body",
                      columns="id:integer, tag:string", **options)
    return run_tokenize_job(spark, job, lexicon, str(tmp_path / "staging"))


def test_job_writes_declared_columns_and_counts_null_text(spark, lexicon, source, tmp_path):
    dest = Table(path=str(tmp_path / "dest"))
    result = run(spark, lexicon, source, dest, tmp_path)
    assert (result.rows_written, result.null_text_rows) == (3, 1)
    df = read(spark, dest)
    assert df.columns == ["id", "tag", "token"]
    rows = sorted((r.id, [t.surface_form for t in r.token]) for r in df.collect())
    assert rows == [(1, ["猫", "は", "寿司"]), (1, ["猫", "は", "寿司"]), (3, [])]


@pytest.mark.parametrize("state", ["missing", "empty", "filled"])
@pytest.mark.parametrize("create,write", [
    ("CREATE_IF_NEEDED", "WRITE_TRUNCATE"), ("CREATE_IF_NEEDED", "WRITE_APPEND"),
    ("CREATE_IF_NEEDED", "WRITE_EMPTY"), ("CREATE_NEVER", "WRITE_TRUNCATE"),
    ("CREATE_NEVER", "WRITE_APPEND"), ("CREATE_NEVER", "WRITE_EMPTY")])
def test_dispositions(spark, lexicon, source, tmp_path, state, create, write):
    dest = Table(path=str(tmp_path / "dest"))
    if state != "missing":
        run(spark, lexicon, source, dest, tmp_path)
        if state == "empty":
            schema = read(spark, dest).schema
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(dest.path)
    before = read(spark, dest).count() if state != "missing" else None
    should_fail = ((state == "missing" and create == "CREATE_NEVER")
                   or (state == "filled" and write == "WRITE_EMPTY"))
    if should_fail:
        with pytest.raises(DispositionError):
            run(spark, lexicon, source, dest, tmp_path, create=create, write=write)
        after = read(spark, dest).count() if state != "missing" else None
        assert after == before
        if state == "missing":
            assert not (tmp_path / "dest").exists()
        return
    run(spark, lexicon, source, dest, tmp_path, create=create, write=write)
    expected = 3 + (before if (state == "filled" and write == "WRITE_APPEND") else 0)
    assert read(spark, dest).count() == expected


def test_invalid_options_fail_before_reading(spark, lexicon, tmp_path):
    missing = Table(path=str(tmp_path / "nothing-here"))
    for options in [dict(mode="FAST"), dict(create="CREATE_ALWAYS"), dict(write="WRITE_ONCE"),
                    dict(output_column="tag"), dict(output_column="")]:
        job = TokenizeJob(source=missing, destination=Table(path=str(tmp_path / "d")),
                          text_column="body", columns="id:integer, tag:string", **options)
        with pytest.raises(JobOptionError):
            check_options(job)
        with pytest.raises(JobOptionError):
            run_tokenize_job(spark, job, lexicon, str(tmp_path / "staging"))


def test_append_with_other_columns_fails(spark, lexicon, source, tmp_path):
    dest = Table(path=str(tmp_path / "dest"))
    run(spark, lexicon, source, dest, tmp_path)
    job = TokenizeJob(source=source, destination=dest, text_column="body", columns="id:integer",
                      write="WRITE_APPEND")
    with pytest.raises(DispositionError):
        run_tokenize_job(spark, job, lexicon, str(tmp_path / "staging"))
    assert read(spark, dest).count() == 3


def test_failed_computation_leaves_destination(spark, lexicon, source, tmp_path):
    dest = Table(path=str(tmp_path / "dest"))
    run(spark, lexicon, source, dest, tmp_path)
    bad = spark.read.parquet(source.path).withColumn(
        "tag", F.when(F.col("id") == 3, F.lit("not a number")).otherwise(F.lit("1")))
    job = TokenizeJob(source=source, destination=dest, text_column="body",
                      columns="id:integer, tag:integer")
    with pytest.raises(Exception):
        run_tokenize_job(spark, job, lexicon, str(tmp_path / "staging"), source_df=bad)
    assert sorted(r.tag for r in read(spark, dest).collect()) == ["a", "a", "c"]
