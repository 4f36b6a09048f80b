"""Every batch job on empty tables: no rows, and the same columns and types as on real data."""

import pytest

from keyledger.plans import archive, checkpoints, counters, ingest, jobs, leaders, metadata, reviews, sessions, store
from keyledger.sources.tables import SCHEMAS, table_path

MODULES = (ingest, jobs, checkpoints, counters, sessions, leaders, store, reviews, archive, metadata)
RENAMED = {"retention_summary": "checkpoint_retention_summary"}
EXTRA = ["sampled_blob_check", "approx_checkpoint_interval_quantiles", "approx_lock_watchers",
         "approx_observation_lag_quantiles", "consistency_repair_plan", "session_renewal_jitter",
         "decode_checkpoint_metadata", "operator_state_growth"]


def _jobs():
    found = {}
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                found[name] = getattr(mod, RENAMED.get(name, name))
    for name in EXTRA:
        for mod in MODULES:
            if hasattr(mod, name):
                found[name] = getattr(mod, name)
    return sorted(found.items())


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(base, name))
    return base


@pytest.mark.parametrize("name, job", _jobs(), ids=[n for n, _ in _jobs()])
def test_empty_tables_give_empty_results(spark, data_dir, empty_dir, name, job):
    out = job(spark, empty_dir)
    assert out.count() == 0
    real = job(spark, f"{data_dir}/sf0.001")
    assert out.schema.simpleString() == real.schema.simpleString()
