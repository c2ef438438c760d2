"""Queries that plain SQL can state, compared with that SQL run by DuckDB."""

import os
from collections import Counter

import duckdb
import pytest

from morphspark.plans import posts

TABLES = ["ja_posts", "lex_words", "lex_connections", "lex_char_classes", "lex_unknown"]


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", sorted(posts.REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_dir, folder_name, query):
    folder = os.path.join(data_dir, folder_name)
    if not os.path.exists(folder):
        folder = os.path.join(data_dir, "..", folder_name)
    got = Counter(tuple(r) for r in getattr(posts, query)(spark, folder).collect())
    want = duck_rows(folder, posts.reference_sql(posts.REFERENCE_SQL[query]))
    assert got == want
