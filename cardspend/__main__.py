"""Run one job over a landing folder from the command line.

    python -m cardspend --list
    python -m cardspend monthly_spend /data/landing --show 20
    python -m cardspend top_merchants /data/landing --out /data/reports/top_merchants

Without ``--out`` the result is printed; with it, it is written as Parquet.
The session is the one ``spark-submit`` provides, or a local one.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cardspend.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardspend", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("landing", nargs="?", help="folder with statement_files, statement_lines and cards")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=50, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in table or not args.landing:
        parser.error("give a job name from --list and a landing folder")
    active = SparkSession.getActiveSession()
    if active is None:
        from cardspend.session import local_session

        active = local_session()
    result = table[args.job](active, args.landing)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
