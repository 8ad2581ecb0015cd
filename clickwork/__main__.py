"""Run one job: ``python -m clickwork <job> <base_dir> [--show N] [--out PATH]``."""

from __future__ import annotations

import argparse

from clickwork.jobs.catalog import JOBS
from clickwork.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickwork", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.base_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
