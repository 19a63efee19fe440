"""Command line: run a report or a job against the tables under a root folder.

    python -m sales_baseline report   --root R --out O [--fy FY2425] [--half 2H] [--which combined|electro]
    python -m sales_baseline refresh  --root R --out O [--fy FY2425]
    python -m sales_baseline backfill --root R --out O [--again FY2425/1H ...]
    python -m sales_baseline export   --root R --out O [--fy FY2425] [--half 2H]

With spark-submit, pass the same arguments after the module path. Outputs go
under ``--out``; reruns replace what they recompute.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sales_baseline.config import DEFAULT_FY, DEFAULT_HALF
from sales_baseline.plans import jobs, queries
from sales_baseline.plans.storage import checkpoint_dir
from sales_baseline.sources.tables import Tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sales_baseline", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["report", "refresh", "backfill", "export"])
    parser.add_argument("--root", required=True, help="folder (or catalog:<db>) holding the input tables")
    parser.add_argument("--out", required=True, help="folder the outputs are written to")
    parser.add_argument("--fy", default=DEFAULT_FY)
    parser.add_argument("--half", default=DEFAULT_HALF)
    parser.add_argument("--which", choices=["combined", "electro"], default="combined")
    parser.add_argument("--again", nargs="*", default=[], metavar="FY/HALF", help="complete halves that backfill computes once more")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"sales-baseline-{args.command}").getOrCreate()
    checkpoint_dir(spark)
    tables = Tables(spark, args.root)
    if args.command == "report":
        frame = (queries.combined_report_frame if args.which == "combined"
                 else queries.electro_report_frame)(spark, args.root, args.fy, args.half)
        print(jobs.publish_report(frame, f"{args.out}/{args.which}_baseline_report", args.fy, args.half))
    elif args.command == "refresh":
        jobs.fiscal_year_refresh(spark, tables, args.fy, args.out)
    elif args.command == "backfill":
        done = jobs.history_backfill(spark, tables, args.out, [tuple(h.split("/")) for h in args.again])
        print(f"computed {len(done)} halves")
    else:
        print(jobs.export_submission(spark, tables, args.fy, args.half, args.out))


if __name__ == "__main__":
    main()
