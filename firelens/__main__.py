"""Run one named job over a tables folder: ``python -m firelens <job> <tables_dir> [options]``.

The result is shown (``--show N``) or written (``--out PATH``, Parquet or CSV).
``python -m firelens --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from firelens import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m firelens", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding one Parquet table per input")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the environment's")
    parser.add_argument("--out", default=None, help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.tables_dir:
        parser.error("a job and a tables folder are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    from firelens.session import build_session

    spark = build_session(args.master, f"firelens-{args.job}")
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
