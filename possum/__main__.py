"""Command line: run a job over a folder of tables.

    spark-submit -m possum reports  TABLES_DIR OUT_DIR     # all 22 reports as TSV folders
    spark-submit -m possum exports  EXPORTS_DIR TABLES_DIR OUT_DIR   # the same straight from export files
    spark-submit -m possum heatmaps TABLES_DIR OUT_DIR     # the seven hourly heatmap CSV files
    spark-submit -m possum load     TABLES_DIR OUT_DIR     # parse the raw feed (loaded + quarantine)
    spark-submit -m possum query NAME TABLES_DIR OUT_DIR   # any job by name, written as Parquet

(or ``python -m possum ...`` with pyspark installed). Output folders are
replaced; a folder that holds the input is refused.
"""

from __future__ import annotations

import argparse
import sys

from possum.session import build_session


def _find_job(name: str):
    from possum.plans import analytics, blocks, loading, models, reports, streams

    for module in (reports, analytics, loading, streams, models, blocks):
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", None) == module.__name__:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="possum", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("reports", "heatmaps", "load"):
        p = sub.add_parser(command)
        p.add_argument("tables_dir")
        p.add_argument("out_dir")
    e = sub.add_parser("exports")
    e.add_argument("exports_dir")
    e.add_argument("tables_dir")
    e.add_argument("out_dir")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("tables_dir")
    q.add_argument("out_dir")
    args = parser.parse_args(argv)

    spark = build_session()
    from possum.plans import loading, reports
    from possum.sources.text import refuse_overwrite

    if args.command == "reports":
        reports.all_reports_batch(spark, args.tables_dir, args.out_dir).show(30, truncate=False)
    elif args.command == "heatmaps":
        for name in reports.HEATMAPS:
            reports.run_heatmap(spark, args.tables_dir, name, args.out_dir)
    elif args.command == "exports":
        reports.reports_from_exports(spark, args.exports_dir, args.tables_dir, args.out_dir)
    elif args.command == "load":
        loading.load_pos_feed(spark, args.tables_dir, args.out_dir)
    else:
        df = _find_job(args.name)(spark, args.tables_dir)
        refuse_overwrite(spark, args.out_dir, args.tables_dir)
        df.write.mode("overwrite").parquet(args.out_dir)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
