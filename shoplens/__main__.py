"""Run one job from the command line and write its result as Parquet.

    python -m shoplens top_categories --data /data/shop --out /warehouse/top_categories
    python -m shoplens run_ad_stream --data /data/shop --out /warehouse/ad_totals --master local[*]
    python -m shoplens run_report_requests --database shop --settings tasks.json --out /warehouse/reports
    python -m shoplens run_ad_stream --topic ads_log --brokers broker:9092 --every "1 second" --out /warehouse/ads
    python -m shoplens --list

A job is any function ``(spark, data_dir, ...)`` of the ``plans`` or
``streaming`` modules whose other parameters have defaults; it runs with them. Report
requests take their conditions from a settings file (see ``plans.requests``), and the ad job
can follow a live topic; both write their tables under ``--out``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = (
    "shoplens.plans.actions",
    "shoplens.plans.categories",
    "shoplens.plans.pages",
    "shoplens.plans.areas",
    "shoplens.plans.users",
    "shoplens.plans.sales",
    "shoplens.plans.learned",
    "shoplens.plans.ads",
    "shoplens.plans.reports",
    "shoplens.streaming.ads",
    "shoplens.streaming.windows",
)


def jobs() -> dict:
    """Name -> job function, for every ``(spark, data_dir, ...)`` function."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            params = list(inspect.signature(fn).parameters.values())
            named = [p.name for p in params[:2]] == ["spark", "data_dir"]
            if named and all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[attr] = fn
    return found


def request_reports(spark, args) -> None:
    from shoplens.plans.requests import run_report_requests
    from shoplens.sources.tables import Tables

    run_report_requests(spark, args.settings, Tables(spark, args.database or args.data, catalog=bool(args.database)), args.out)


def follow_topic(spark, args) -> None:
    """Run the ad job on a topic until it is stopped. Users in the blacklist of ``--data`` are banned beforehand."""
    from shoplens import schemas
    from shoplens.sources.streams import ad_log_stream
    from shoplens.sources.tables import Tables
    from shoplens.streaming.ads import finish, start_ad_job

    records = ad_log_stream(spark, args.topic, fmt="kafka", kafka_options={"kafka.bootstrap.servers": args.brokers})
    prior = Tables(spark, args.data).blacklist() if args.data else spark.createDataFrame([], schemas.AD_BLACKLIST)
    finish(start_ad_job(records, prior, args.out, trigger={"processingTime": args.every}, replayed=False))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--data", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="where to write the result as Parquet")
    parser.add_argument("--settings", help="run_report_requests: file with the conditions of each task")
    parser.add_argument("--database", help="run_report_requests: catalog database to read instead of --data")
    parser.add_argument("--topic", help="run_ad_stream: topic to follow instead of the stored records in --data")
    parser.add_argument("--brokers", help="run_ad_stream: brokers of the topic")
    parser.add_argument("--every", default="1 second", help="run_ad_stream: time between micro-batches")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted([*available, "run_report_requests"])))
        return 0
    special = None
    if args.job == "run_report_requests" and args.settings and (args.data or args.database):
        special = request_reports
    elif args.job == "run_ad_stream" and args.topic and args.brokers:
        special = follow_topic
    if not args.out or not special and (args.job not in available or not args.data):
        parser.error("give a known job, its input and --out")
    from shoplens.session import build_session

    spark = build_session(f"shoplens-{args.job}", master=args.master)
    if special:
        special(spark, args)
        return 0
    result = available[args.job](spark, args.data)
    result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
