"""Every job that has reference SQL equals it, row for row, on two data sets.

The SQL (DuckDB) sits beside each job as a ``<JOB>_SQL`` constant and states
the result independently of the Spark plan.
"""

import pytest

from keyledger.plans import archive, checkpoints, counters, ingest, jobs, leaders, restores, reviews, sessions, store

import oracle

MODULES = (ingest, jobs, checkpoints, counters, sessions, leaders, store, reviews, archive, restores)
RENAMED = {"retention_summary": "checkpoint_retention_summary"}


def _pairs():
    pairs = []
    for mod in MODULES:
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                fn = getattr(mod, RENAMED.get(name, name))
                pairs.append(pytest.param(fn, getattr(mod, attr), id=name))
    return pairs


PAIRS = _pairs()


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 55


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return oracle.duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return oracle.duck(odd)


@pytest.mark.parametrize("job, sql", PAIRS)
def test_matches_sql_at_sf001(spark, sf001, duck_sf001, job, sql):
    assert oracle.diff(job(spark, sf001), duck_sf001, sql) is None


@pytest.mark.parametrize("job, sql", PAIRS)
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert oracle.diff(job(spark, odd), duck_odd, sql) is None


SCANNING = {"job_status_history", "job_graph_change_feed", "expired_checkpoints", "checkpoint_id_gaps",
            "checkpoint_cadence", "assign_checkpoint_numbers", "counter_next_value",
            "lost_counter_updates", "session_leases", "late_renewals", "node_lease_coverage",
            "leader_changes", "leadership_transitions", "leadership_tenures", "fenced_write_audit",
            "leader_vacancy_intervals", "leader_confirmation_delay", "tenure_write_counts",
            "stale_leader_observations", "unissued_checkpoint_ids"}


@pytest.mark.parametrize("job, sql", [p for p in PAIRS if p.id in SCANNING])
def test_matches_sql_with_hot_keys_split(spark, sf001, duck_sf001, scan_mode, job, sql):
    assert oracle.diff(job(spark, sf001), duck_sf001, sql) is None
