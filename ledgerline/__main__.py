"""Command line: run one report or job over a folder of raw tables.

    spark-submit -m ledgerline monthly_trend s3://bucket/raw --out s3://bucket/out/monthly
    python -m ledgerline warehouse_load /data/raw --target /data/warehouse

Reports are written to ``--out`` as Parquet (or shown when no output is
given); jobs write their own tables under ``--target`` and print a summary.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerline.plans import checks, customers, fulfilment, jobs, pipeline, products, reports, warehouse

MODULES = [reports, checks, warehouse, customers, products, fulfilment, jobs, pipeline]
HELPERS = {"raw_sales", "star_tables"}


def available() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if (fn.__module__ == module.__name__ and names[:2] == ["spark", "folder"] and optional
                    and not name.startswith("_") and name not in HELPERS):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    runnable = available()
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.split("\n\n")[0])
    parser.add_argument("name", choices=sorted(runnable))
    parser.add_argument("folder", help="folder with one Parquet file per raw table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=50, help="rows to print when --out is not given")
    parser.add_argument("--target", help="output root for jobs that write tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerline-{args.name}").getOrCreate()
    fn = runnable[args.name]
    kwargs = {"target": args.target} if args.target and "target" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.folder, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        rows = result.take(args.rows + 1)
        spark.createDataFrame(rows[:args.rows], result.schema).show(args.rows, truncate=False)
        if len(rows) > args.rows:
            print(f"Only the first {args.rows} rows are shown; --rows shows more, --out writes all.")


if __name__ == "__main__":
    main()
