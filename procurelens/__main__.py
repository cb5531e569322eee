"""Command line: run one job over a folder of source tables and write or show its result.

    python -m procurelens list
    python -m procurelens top_vendors s3a://bucket/purchasing/2024 --out s3a://bucket/reports/top_vendors
    python -m procurelens invoice_risk_labels /data/purchasing --show 20
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from procurelens import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters) == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="procurelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list' to print the job names")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet for the five source tables")
    parser.add_argument("--out", help="write the result here (overwriting)")
    parser.add_argument("--format", default="parquet", help="output format for --out (parquet, csv, json)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in job_names():
            print(f"{name:32s} {(getattr(jobs, name).__doc__ or '').strip()}")
        return
    if args.job not in job_names() or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; run 'python -m procurelens list'")
    spark = SparkSession.builder.appName(f"procurelens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
