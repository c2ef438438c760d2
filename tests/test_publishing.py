"""A failed publish leaves the earlier rows readable and the new result in staging."""

import pytest

from morphspark.sources import tables
from morphspark.sources.tables import Table, read, write_table


@pytest.mark.parametrize("kind", ["path", "table"])
def test_failed_swap_keeps_both_results(spark, tmp_path, monkeypatch, kind):
    place = Table(path=str(tmp_path / "out")) if kind == "path" else Table(name="publish_test")
    staging = tmp_path / "staging"
    write_table(spark, spark.range(3), place, str(staging))
    rename, calls = tables._rename, []

    def broken(session, what, old, new):
        calls.append(new)
        if len(calls) == 2:
            raise OSError("made up for the test")
        rename(session, what, old, new)

    monkeypatch.setattr(tables, "_rename", broken)
    with pytest.raises(OSError):
        write_table(spark, spark.range(9), place, str(staging))
    assert read(spark, place).count() == 3
    assert [spark.read.parquet(str(p)).count() for p in staging.iterdir()] == [9]
    monkeypatch.undo()
    write_table(spark, spark.range(5), place, str(staging))
    assert read(spark, place).count() == 5
    write_table(spark, spark.range(2), place, str(staging), write="WRITE_APPEND")
    assert read(spark, place).count() == 7
    if kind == "table":
        for row in spark.catalog.listTables():
            if row.name.startswith("publish_test"):
                spark.sql(f"DROP TABLE {row.name}")


def test_staged_files_are_moved_not_copied(spark, tmp_path, monkeypatch):
    place, staging = Table(path=str(tmp_path / "new" / "out")), str(tmp_path / "staging")
    moved, rename = [], tables._rename
    monkeypatch.setattr(tables, "_rename", lambda s, kind, old, new: (moved.append(old), rename(s, kind, old, new)))
    write_table(spark, spark.range(3), place, staging)
    write_table(spark, spark.range(4), place, staging, write="WRITE_APPEND")
    assert sorted(r.id for r in read(spark, place).collect()) == [0, 0, 1, 1, 2, 2, 3]
    assert moved and all(old.startswith(staging) for old in moved)

    calls = []

    def broken(session, kind, old, new):
        calls.append(new)
        if len(calls) == 2:
            raise OSError("made up for the test")
        rename(session, kind, old, new)

    monkeypatch.setattr(tables, "_rename", broken)
    with pytest.raises(OSError):
        write_table(spark, spark.range(9).repartition(3), place, staging, write="WRITE_APPEND")
    assert read(spark, place).count() == 7
