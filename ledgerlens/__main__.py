"""Command line: write named results of the stored tables as Parquet.

    python -m ledgerlens TABLES_DIR OUT_DIR [JOB ...]

Each job in ``ledgerlens.plans.jobs`` is written to ``OUT_DIR/<job>.parquet``; with no
job named, the prioritised action table, branch cards and executive summary are written.
Existing outputs are never replaced.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerlens.plans import jobs
from ledgerlens.session import build_session

DEFAULT_JOBS = ("prioritize_actions", "branch_action_cards", "executive_kpis")


def available_jobs() -> list[str]:
    """Names of all jobs the command line can write."""
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments and write each named result."""
    parser = argparse.ArgumentParser(prog="python -m ledgerlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("jobs", nargs="*", default=list(DEFAULT_JOBS))
    args = parser.parse_args(argv)
    known = set(available_jobs())
    unknown = [j for j in args.jobs if j not in known]
    if unknown:
        parser.error(f"unknown job(s): {', '.join(unknown)}; choose from {', '.join(sorted(known))}")
    spark = build_session()
    for name in args.jobs:
        df = getattr(jobs, name)(spark, args.tables_dir)
        df.write.mode("errorifexists").parquet(f"{args.out_dir.rstrip('/')}/{name}.parquet")
        print(f"wrote {name}")


if __name__ == "__main__":
    main()
