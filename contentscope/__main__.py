"""Command line: list the jobs, or run one over a folder of tables.

    python -m contentscope list
    python -m contentscope run baseline_refresh_queue /data/warehouse --show 20
    python -m contentscope run final_refresh_queue /data/warehouse --out /shared/queues/final
"""

from __future__ import annotations

import argparse
import sys

from contentscope.catalog import JOBS
from contentscope.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="contentscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("root", help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", default=None, help="Spark master URL, e.g. local[8]; default: the submitted one")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            print(f"{name:32s} {job.description}")
        return 0
    spark = build_session(master=args.master)
    df = JOBS[args.job].run(spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
