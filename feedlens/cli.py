"""Run a feedlens job from the command line (or ``spark-submit``).

    spark-submit feedlens/cli.py daily_slice_etl --data-dir /data/logs \\
        --param as_of=2024-03-28T12:00:00 --param table_path=/warehouse/slices
    python -m feedlens daily_kpis --data-dir /data/logs --param as_of=2024-03-28 --show 5

The job's result is written to ``--output`` (Parquet, or CSV with
``--format csv``) or printed with ``--show``.  A scheduler runs one command
per job and passes the run time explicitly, so reruns give the same answer.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import jobs
from .session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    if "," in text:
        return tuple(_value(part) for part in text.split(","))
    return text


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="feedlens", description="Run a feedlens job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--data-dir", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE",
                        help="job parameter, e.g. as_of=2024-03-28T12:00:00 (repeatable)")
    parser.add_argument("--output", help="write the result here")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan (scans, pushed filters, shuffles) and stop")
    parser.add_argument("--master", help="Spark master when not set by spark-submit")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key.strip()] = _value(value.strip())
    spark = build_session(args.master, app_name=f"feedlens-{args.job}")
    result = getattr(jobs, args.job)(spark, args.data_dir, **params)
    if args.explain:
        result.explain("formatted")
        return 0
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
