"""Snapshot tables: rows replaced by key, repeated batches, folding and competing writers."""

import os

import pytest
from py4j.protocol import Py4JJavaError

from keyledger.sources.snapshots import FOLD, SnapshotTable

SCHEMA = "k string, v long, text string"


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_rows_are_replaced_by_key_and_folders_stay_few(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"), SCHEMA, ["k"], "v")
    want = {}
    for batch in range(2 * FOLD + 3):
        new = [(f"k{i}", 100 * batch + i if i != 1 else -batch, f"b{batch}") for i in range(batch % 4 + 1)]
        table.add(spark.createDataFrame(new, SCHEMA).repartition(1), batch)
        for k, v, text in new:
            if k not in want or v > want[k][0]:
                want[k] = v, text
        assert rows(table.read()) == sorted((k, *v) for k, v in want.items())
        assert len(table._manifest()["parts"]) <= FOLD + 2
    table.fold()
    part, = table._manifest()["parts"]
    assert rows(spark.read.parquet(f"{table.path}/{part['path']}")) == sorted((k, *v) for k, v in want.items())


def test_a_repeated_batch_changes_nothing_and_old_snapshots_stay(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"), SCHEMA, order="v")
    assert rows(table.read()) == []
    one, two = (spark.createDataFrame([(k, 1, None)], SCHEMA) for k in "ab")
    table.add(one, 0)
    table.add(two, 1)
    assert rows(table.add(one, 1)) == [("b", 1, None)]
    assert rows(table.read()) == [("a", 1, None), ("b", 1, None)]
    assert rows(table.read(before=1)) == [("a", 1, None)]
    assert rows(table.replace(one)) == rows(table.read()) == [("a", 1, None)]


def test_the_second_of_two_writers_fails_and_loses_nothing(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"), SCHEMA)
    table.add(spark.createDataFrame([("a", 1, None)], SCHEMA))
    stale = table._manifest()
    table.add(spark.createDataFrame([("b", 1, None)], SCHEMA))
    with pytest.raises(Py4JJavaError, match="FileAlreadyExists"):
        table._publish({**stale, "number": stale["number"] + 1})
    assert table.read().count() == 2
    assert [n for n in os.listdir(tmp_path / "t" / "_snapshots") if n.endswith(".json")]


def test_a_rerun_replaces_the_store_report(spark, odd, tmp_path):
    from keyledger.plans.reviews import daily_store_report, store_report
    out = str(tmp_path / "report")
    first = rows(daily_store_report(spark, odd, out))
    assert first and rows(daily_store_report(spark, odd, out)) == first == rows(store_report(spark, out).read())
    assert len({day for day, *_ in first}) == len(first)
