"""Key paths of the store: split them into their parts, and list ids under a prefix."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Directory names of the record families, and the cluster-wide leader lock names.
JOB_FAMILIES = ("jobstatus", "jobgraphs", "checkpoint-counter")
CHECKPOINT_FAMILY = "checkpoints"
LEADER_FAMILY = "leader"
CLUSTER_LOCKS = ("resource_manager", "dispatcher", "rest_server")
JOB_LOCK_ROLE = "job_manager"
JOB_ID = "[0-9a-f]{32}"


def parse_keys(df: DataFrame, path: str = "path", root: str = "ha/",
               directories: Mapping[str, str] | None = None) -> DataFrame:
    """Split key paths into ``family``, ``entity``, ``version`` and ``role``.

    The whole path must match one layout exactly (case and white space
    matter), with job ids of 32 lower-case hex characters:
    ``<root><family>/<job>`` for job status, job graphs and counters;
    ``<root>checkpoints/<job><id>`` with 1 to 18 digits; the cluster locks
    ``<root>leader/<name>_lock``; and ``<root>leader/<job>job_manager_lock``.
    A path fitting no layout keeps the row with all four parts null.
    ``directories`` gives the directory of each family that a store keeps
    elsewhere, as in ``{"leader": "locks/leaders"}``; ``family`` stays the name
    of the family.
    """
    names = {f: f for f in (*JOB_FAMILIES, CHECKPOINT_FAMILY, LEADER_FAMILY)}
    if unknown := set(directories or {}) - set(names):
        raise ValueError(f"unknown key families: {', '.join(sorted(unknown))}")
    names |= directories or {}
    if len(set(names.values())) < len(names):
        raise ValueError("two key families share a directory")
    r = re.escape(root)
    fam = "|".join(re.escape(names[f]) for f in JOB_FAMILIES)
    locks = "|".join(CLUSTER_LOCKS)
    p = F.col(path)
    job_re = rf"\A{r}({fam})/({JOB_ID})\z"
    ckpt_re = rf"\A{r}{re.escape(names[CHECKPOINT_FAMILY])}/({JOB_ID})([0-9]{{1,18}})\z"
    cluster_re = rf"\A{r}{re.escape(names[LEADER_FAMILY])}/({locks})_lock\z"
    joblock_re = rf"\A{r}{re.escape(names[LEADER_FAMILY])}/({JOB_ID}){JOB_LOCK_ROLE}_lock\z"
    is_job, is_ckpt = p.rlike(job_re), p.rlike(ckpt_re)
    is_cluster, is_joblock = p.rlike(cluster_re), p.rlike(joblock_re)
    directory = F.regexp_extract(p, job_re, 1)
    job_family = F.coalesce(*[F.when(directory == names[f], f) for f in JOB_FAMILIES])
    family = (F.when(is_job, job_family)
              .when(is_ckpt, F.lit(CHECKPOINT_FAMILY))
              .when(is_cluster | is_joblock, F.lit(LEADER_FAMILY)))
    entity = (F.when(is_job, F.regexp_extract(p, job_re, 2))
              .when(is_ckpt, F.regexp_extract(p, ckpt_re, 1))
              .when(is_joblock, F.regexp_extract(p, joblock_re, 1)))
    version = F.when(is_ckpt, F.regexp_extract(p, ckpt_re, 2).try_cast("long"))
    role = (F.when(is_cluster, F.regexp_extract(p, cluster_re, 1))
            .when(is_joblock, F.lit(JOB_LOCK_ROLE)))
    return df.select("*", family.alias("family"), entity.alias("entity"),
                     version.alias("version"), role.alias("role"))


def list_keys(df: DataFrame, prefix: str, path: str = "path", name: str = "job_id") -> DataFrame:
    """The distinct last path segments of the paths that start with ``prefix`` exactly."""
    seg = F.substring_index(F.col(path), "/", -1)
    return (df.filter(F.col(path).startswith(prefix))
            .select(seg.alias(name)).filter(F.col(name) != "").distinct())
