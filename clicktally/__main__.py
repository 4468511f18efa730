"""Run one job from the command line.

    python -m clicktally JOB BASE_DIR [--out PATH] [--show N] [--master URL]

BASE_DIR holds the tables as ``{name}.parquet``.  With ``--out`` the result
is written as Parquet; otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse

from .plans.catalog import jobs
from .session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clicktally", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(catalog)))
        return
    if args.job not in catalog or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing BASE_DIR")
    spark = build_session(args.master)
    result = catalog[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
