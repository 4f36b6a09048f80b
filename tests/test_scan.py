"""Keyed scans against a row-at-a-time version, with keys whole and split into chunks."""

import random

from pyspark.sql import functions as F

from keyledger.operators.scan import KeyedScan


def _rows(seed=7):
    rng = random.Random(seed)
    rows = []
    # one hot key with most rows, a few small keys, a null key and a one-row key
    for key, count in (("hot", 60), ("a", 5), ("b", 3), (None, 4), ("solo", 1)):
        orders = rng.sample(range(1000), count)
        for o in orders:
            v = rng.choice([None, rng.randint(-5, 9)])
            rows.append((key, o, v))
    rng.shuffle(rows)
    return rows


def _brute(rows):
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v))
    out = {}
    for k, items in by_key.items():
        items.sort()
        run_sum, run_max, last = 0, None, None
        after = [None] * len(items)
        following = None
        for i in range(len(items) - 1, -1, -1):
            after[i] = following
            if items[i][1] is not None:
                following = items[i][1]
        for i, (o, v) in enumerate(items):
            prev_v = items[i - 1][1] if i else None
            prev_o = items[i - 1][0] if i else None
            next_o = items[i + 1][0] if i + 1 < len(items) else None
            reach = run_max
            run_sum += v or 0
            if v is not None:
                run_max = v if run_max is None else max(run_max, v)
                last = v
            out[(k, o)] = (prev_o, prev_v, next_o, run_sum, reach, last, i + 1, len(items) - i,
                           after[i])
    return out


def test_scans_match_row_at_a_time(spark, scan_mode):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, o long, v long").repartition(3)
    scan = (KeyedScan(df, "k", "o")
            .prev(["o", "v"], ["po", "pv"])
            .next("o", "no")
            .running(F.coalesce(F.col("v"), F.lit(0)), "rs")
            .running(F.col("v"), "rm", how="max", inclusive=False)
            .carry(F.col("v"), "lv")
            .position("pos")
            .position("rpos", reverse=True)
            .carry(F.col("v"), "nv", inclusive=False, reverse=True))
    if scan_mode != "whole":
        assert scan.split_chunks > 0
    got = {(r.k, r.o): (r.po, r.pv, r.no, r.rs, r.rm, r.lv, r.pos, r.rpos, r.nv)
           for r in scan.result().collect()}
    assert got == _brute(rows)


def test_scan_on_empty_frame_keeps_schema(spark, scan_mode):
    df = spark.createDataFrame([], "k string, o long, v long")
    out = KeyedScan(df, "k", "o").prev("v").result()
    assert out.columns == ["k", "o", "v", "prev_v"]
    assert out.count() == 0


def test_scan_plan_has_no_python(spark):
    df = spark.createDataFrame(_rows(), "k string, o long, v long")
    plan = KeyedScan(df, "k", "o").prev("v").result()._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_chunks_are_even_when_a_key_comes_in_a_burst(spark):
    # nine in ten rows of the large key lie in a thousandth of its order range
    burst = spark.range(90_000).select(F.lit("hot").alias("k"), (F.col("id") / 90 + 500_000).alias("o"))
    calm = spark.range(10_000).select(F.lit("hot").alias("k"), (F.col("id") * 100.0).alias("o"))
    small = spark.range(20_000).select(F.concat(F.lit("k"), F.col("id") % 4000).alias("k"), F.col("id").cast("double"))
    spark.conf.set("keyledger.scan.rowsPerChunk", "5000")
    try:
        scan = KeyedScan(burst.union(calm).union(small), "k", "o")
    finally:
        spark.conf.unset("keyledger.scan.rowsPerChunk")
    sizes = [r["count"] for r in scan.df.filter("k = 'hot'").groupBy("_chunk").count().collect()]
    assert sum(sizes) == 100_000 and len(sizes) >= 12
    assert max(sizes) < 10_000
    assert scan.df.filter("_split").select("k").distinct().count() == 1
