"""Run one named job: ``python -m marquee JOB DATA_DIR [--show N] [--out PATH]``."""

from __future__ import annotations

import argparse

from marquee.plans import JOBS
from marquee.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of printing")
    args = parser.parse_args()
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
