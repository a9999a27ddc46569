"""Run one job from the command line.

    python -m agentlens usage_by_model /data/agents --start 2026-03-10 --user svc-nightly-eval
    python -m agentlens session_summary /data/agents --out /data/reports/session_summary

Without ``--out`` the first rows are shown; with it the whole result is
written as Parquet (overwriting that folder).
"""

from __future__ import annotations

import argparse
import inspect

from agentlens import jobs

SCOPE_OPTIONS = ["start", "end", "user", "session", "tool", "agent"]


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m agentlens", description="Run one agentlens job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding agent_events.parquet and the other tables")
    for option in SCOPE_OPTIONS:
        parser.add_argument(f"--{option}")
    parser.add_argument("--store", help="folder for stored tables (default: under spark.checkpoint.dir)")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = (SparkSession.builder.appName(f"agentlens-{args.job}")
             .config("spark.ui.enabled", "false")
             .getOrCreate())
    fn = getattr(jobs, args.job)
    accepted = inspect.signature(fn).parameters
    kwargs = {k: getattr(args, k) for k in SCOPE_OPTIONS + ["store"]
              if k in accepted and getattr(args, k) is not None}
    result = fn(spark, args.folder, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=60)


if __name__ == "__main__":
    main()
