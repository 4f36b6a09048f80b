"""Filtering a large table by the keys of another before a join."""

from keyledger.operators.filters import maybe_among
from keyledger.operators.retention import recoverable_versions


def test_keys_pass_and_most_others_do_not(spark):
    rows = spark.range(20_000).selectExpr("if(id % 100 = 7, null, concat('p', id)) as pointer", "id")
    keys = rows.filter("id % 50 = 0").union(rows.filter("id = 7"))
    got = {r.id for r in maybe_among(rows, "pointer", keys).collect()}
    wanted = set(range(0, 20_000, 50))
    assert wanted <= got and len(got - wanted) < 5
    crowded = {r.id for r in maybe_among(rows, "pointer", keys, bits=1024).collect()}
    assert wanted <= crowded and len(crowded) < 10_000
    assert maybe_among(rows, "pointer", keys.limit(0)).count() == 0


def test_only_retained_payloads_are_shuffled(spark, tmp_path):
    """Of 10,000 payloads two are retained; rows written by the exchanges stay far below that."""
    path = str(tmp_path / "payloads")
    spark.range(10_000).selectExpr("concat('p', id) as pointer", "cast(repeat('x', 50) as binary) as payload").write.parquet(path)
    kept = spark.createDataFrame([("a", 1, "p1"), ("a", 2, "p2"), ("b", 1, "none")], "job string, version long, pointer string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = recoverable_versions(kept, spark.read.parquet(path), "job")
        assert sorted((r.version, len(r.payload)) for r in found.collect()) == [(1, 50), (2, 50)]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    lines = plan.split("== Initial Plan ==")[-1].splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line]
    assert len(scans) == 2
    for scan in scans:  # going up from the scan, the filter comes before the first exchange of rows
        above = [line for line in lines[:scan][::-1] if "BroadcastHashJoin" in line or "Exchange hashpartitioning" in line]
        assert "BroadcastHashJoin" in above[0]
