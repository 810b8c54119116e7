"""Command line: run a report, the refresh chain or an export.

    python -m adsift report funnel_summary --tables /data/warehouse --as-of 2026-08-22 --out /shared/out/summary
    python -m adsift report campaign_funnel --tables /data/warehouse --out /shared/out/campaigns
    python -m adsift refresh --tables /data/warehouse --store /shared/adsift --as-of 2026-08-22
    python -m adsift export --tables /data/warehouse --out /shared/adsift/documents

Run it with ``spark-submit -m`` style launchers or plain ``python`` (a local
session). Outputs go to Parquet folders.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from adsift.plans import audits, funnels, performance, quality_reports, refresh, scorecards, segment_reports, snapshot_jobs, spending

REPORT_MODULES = (funnels, spending, audits, performance, scorecards, segment_reports, quality_reports)


def reports() -> dict:
    """Every report function of the plan modules, by name."""
    found = {}
    for module in REPORT_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and not name.startswith("_"):
                found[name] = fn
    found["publish_gates"] = refresh.publish_gates
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the chosen command; returns the exit code."""
    parser = argparse.ArgumentParser(prog="adsift", description="Paid-campaign audits on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report")
    rep.add_argument("name", choices=sorted(reports()))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--as-of")
    rep.add_argument("--out", required=True, help="folder for the result, which must not exist yet")
    ref = sub.add_parser("refresh", help="run the rolling, monthly, daily and segment refreshes")
    ref.add_argument("--tables", required=True)
    ref.add_argument("--store", required=True)
    ref.add_argument("--as-of")
    ref.add_argument("--lookback-days", type=int, default=0, help="re-read this many recorded days")
    exp = sub.add_parser("export", help="write the dashboard JSON documents")
    source = exp.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="compute the results from these tables")
    source.add_argument("--store", help="export the latest published versions of this store")
    exp.add_argument("--out", required=True)
    exp.add_argument("--as-of")
    args = parser.parse_args(argv)

    if args.command == "report" and args.as_of and "as_of" not in inspect.signature(reports()[args.name]).parameters:
        parser.error(f"{args.name} covers its whole history and takes no --as-of")

    from adsift.session import build_session

    spark = build_session()
    if args.command == "report":
        fn = reports()[args.name]
        fn(spark, args.tables, **({"as_of": args.as_of} if args.as_of else {})).write.parquet(args.out)
        return 0
    if args.command == "refresh":
        report = refresh.full_refresh_run(
            spark, args.tables, store_root=args.store, as_of=args.as_of, lookback_days=args.lookback_days
        )
        report.show(truncate=False)
        return 1 if any(r["status"] == refresh.FAILED for r in report.collect()) else 0
    if args.store:
        import datetime as dt

        from adsift.config import DEFAULT_AS_OF, as_date
        from adsift.plans.store import ResultStore
        from adsift.sources import snapshots

        as_of = as_date(args.as_of, DEFAULT_AS_OF)
        documents = snapshots.export_documents(
            ResultStore(spark, args.store), as_of, dt.datetime.now(dt.timezone.utc).isoformat()
        )
        snapshots.write_documents(documents, args.out)
        return 0
    snapshot_jobs.snapshot_export(spark, args.tables, folder=args.out, as_of=args.as_of)
    return 0


if __name__ == "__main__":
    sys.exit(main())
