"""Command line: run the scheduled audit, or one job into a parquet folder.

    python -m keyledger audit --base DIR --out DIR [--run-id ID] [--n 3]
    python -m keyledger run JOB --base DIR --out DIR [--param name=value ...]
    python -m keyledger list

With ``spark-submit``, pass the package with ``--py-files`` and this module as
the application.  The session comes from the environment (``spark-submit``
settings or a local default).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from keyledger.plans import audit, checkpoints, counters, ingest, jobs, leaders, sessions, store

MODULES = (ingest, jobs, checkpoints, counters, sessions, leaders, store)


def available_jobs() -> dict:
    """Every batch job of the plans modules: public functions taking ``(spark, base, ...)``."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"] and inspect.getdoc(fn):
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m keyledger")
    sub = parser.add_subparsers(dest="command", required=True)
    a = sub.add_parser("audit", help="clean all logs and write the plans and reports")
    a.add_argument("--base", required=True)
    a.add_argument("--out", required=True)
    a.add_argument("--run-id", default="latest")
    a.add_argument("--n", type=int, default=audit.DEFAULT_N)
    r = sub.add_parser("run", help="run one job and write its rows as parquet")
    r.add_argument("job")
    r.add_argument("--base", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--param", action="append", default=[], help="name=value")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(available_jobs().items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    spark = SparkSession.builder.appName(f"keyledger-{args.command}").getOrCreate()
    if args.command == "audit":
        audit.nightly_store_audit(spark, args.base, n=args.n, out=args.out, run_id=args.run_id).show(
            truncate=False)
        return 0
    found = available_jobs()
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see: python -m keyledger list")
    params = dict(p.split("=", 1) for p in args.param)
    df = found[args.job](spark, args.base, **{k: _value(v) for k, v in params.items()})
    if not audit.publish(df, args.out):
        parser.error(f"{args.out} already holds a result; choose another folder")
    return 0


if __name__ == "__main__":
    sys.exit(main())
