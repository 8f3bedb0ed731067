"""Run one job from the command line.

    python -m capstan <job> <tables> [--as-of "2024-06-14 12:30"] [--out PATH] [--show N]

``<job>`` is any job of the modules in ``capstan.plans`` or of ``capstan.streaming.jobs``. With ``--out`` the
result is written there as Parquet, or a job that keeps tables of its own keeps
them there; otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from capstan.plans import audit, capacity, keyed, propensity, releases, series, tracking, vocabulary
from capstan.session import build_session
from capstan.streaming import jobs as streams

MODULES = [audit, capacity, keyed, tracking, releases, propensity, vocabulary, series, streams]


def find_job(name: str):
    """The job function called ``name``: a public function taking (spark, tables, ...)."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables"]:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="capstan", description="Run one capstan job.")
    parser.add_argument("job")
    parser.add_argument("tables", help="folder holding the operational tables as <name>.parquet")
    parser.add_argument("--as-of", help="run time, 'YYYY-MM-DD HH:MM' (default: the job's)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    args = parser.parse_args(argv)
    fn = find_job(args.job)
    spark = build_session(args.master)
    kwargs = {}
    if args.as_of:
        kwargs["as_of"] = datetime.fromisoformat(args.as_of)
    keeps = args.out and "out" in inspect.signature(fn).parameters
    if keeps:
        kwargs["out"] = args.out
    result = fn(spark, args.tables, **kwargs)
    if args.out and not keeps:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
