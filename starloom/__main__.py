"""Command line: run a refresh, an incremental load or a report.

    python -m starloom refresh --source DIR [--warehouse DIR] [--as-of TIMESTAMP]
    python -m starloom incremental --source DIR [--warehouse DIR]
    python -m starloom report NAME --source DIR [--out DIR]
    python -m starloom list

Reports are the ``*_job`` functions of the plan modules; ``--out`` writes the
result as Parquet (to a new folder), otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse

from starloom.plans import (
    baskets, change_points, customer_counts, erasure, gold, incremental, purchase_patterns, quality, recommendations,
    refresh, reports, same_person, silver, similar_customers, timelines, withdrawals,
)
from starloom.session import build_session
from starloom.sources import extracts

_MODULES = (silver, gold, refresh, reports, quality, extracts, incremental, baskets, change_points,
            customer_counts, purchase_patterns, recommendations, same_person, similar_customers, timelines,
            erasure, withdrawals)


def available_reports() -> dict:
    jobs = {}
    for module in _MODULES:
        for name in dir(module):
            if name.endswith("_job") and callable(getattr(module, name)):
                jobs[name[:-4]] = getattr(module, name)
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "incremental"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True)
        p.add_argument("--warehouse")
        p.add_argument("--as-of")
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("--source", required=True)
    p.add_argument("--out")
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(available_reports())))
        return
    spark = build_session()
    if args.command == "refresh":
        refresh.refresh_warehouse_job(spark, args.source, args.warehouse, args.as_of).show(20, False)
    elif args.command == "incremental":
        incremental.incremental_fact_refresh_job(spark, args.source, args.warehouse,
                                                 args.as_of).show(20, False)
    else:
        df = available_reports()[args.name](spark, args.source)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, False)


if __name__ == "__main__":
    main()
