"""Command line: list the jobs, or run one over a folder of tables.

    python -m cadence list
    python -m cadence run JOB TABLES_DIR [--output PATH] [--show N] [--master local[8]]

``run`` writes the job's result as Parquet to ``--output`` when given, and
prints the first ``--show`` rows otherwise.
"""

from __future__ import annotations

import argparse
import sys

from cadence.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cadence", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    args = parser.parse_args(argv)

    from cadence.plans.registry import JOBS

    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            summary = (job.__doc__ or "").strip().splitlines()[0] if job.__doc__ else ""
            print(f"{name:40s} {summary}")
        return 0
    if args.job not in JOBS:
        print(f"unknown job {args.job!r}; see 'python -m cadence list'", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
