"""Command line for the two batch jobs, for use with spark-submit or ``python -m shelfcast``.

    python -m shelfcast forecast --products P --sales S --report R \
        --step 0.1 --iterations 100 --coefficient 0.5 --horizon 14 --task-id T [--as-of 2024-03-23]
    python -m shelfcast materials --products P --edges E --composition C

Inputs are Parquet paths or names of catalog tables, targets are names of catalog tables,
created if missing. The session is taken from spark-submit's configuration;
``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from shelfcast.plans.forecast import ForecastParams
from shelfcast.plans.materials import material_requirements_job
from shelfcast.plans.report_job import sales_forecast_job


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    fc = jobs.add_parser("forecast", help="forecast every valid product and replace the report table")
    fc.add_argument("--products", required=True)
    fc.add_argument("--sales", required=True)
    fc.add_argument("--report", required=True)
    fc.add_argument("--step", type=float, required=True)
    fc.add_argument("--iterations", type=int, required=True)
    fc.add_argument("--coefficient", type=float, required=True)
    fc.add_argument("--horizon", type=int, required=True)
    fc.add_argument("--task-id", required=True)
    fc.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today())
    fc.add_argument("--tol", type=float, default=0.001)
    fc.add_argument("--min-active", type=int, default=20)
    mat = jobs.add_parser("materials", help="explode every product's BOM and replace slice 0")
    mat.add_argument("--products", required=True)
    mat.add_argument("--edges", required=True)
    mat.add_argument("--composition", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"shelfcast-{args.job}").getOrCreate()
    if args.job == "forecast":
        params = ForecastParams(
            as_of=args.as_of,
            horizon=args.horizon,
            avg_coefficient=args.coefficient,
            step_size=args.step,
            iterations=args.iterations,
            tol=args.tol,
            min_active=args.min_active,
        ).validated()
        table = sales_forecast_job(spark, args.products, args.sales, args.report, params, args.task_id)
    else:
        table = material_requirements_job(spark, args.products, args.edges, args.composition)
    print(f"{args.job}: target now holds {table.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
