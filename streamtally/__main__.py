"""Command line: run a job over a folder of tables, or start the click statistics stream.

    python -m streamtally jobs
    python -m streamtally run daily_course_clicks /data/tables /data/out/daily_course_clicks
    python -m streamtally click-stream --archive /landing/log_records --out /data/click_stats \\
        --checkpoint /checkpoints/click_stats
    python -m streamtally click-stream --brokers broker:9092 --topics course-access,course-access-app \\
        --out /data/click_stats --checkpoint /checkpoints/click_stats
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from streamtally.plans import access_log_jobs, blacklist_jobs, counter_jobs, stream_jobs, word_jobs
from streamtally.session import build_session

JOB_MODULES = [access_log_jobs, blacklist_jobs, counter_jobs, stream_jobs, word_jobs]


def all_jobs() -> dict:
    """Every public job function of (spark, tables_dir), by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(signature.parameters)[:2] == ["spark", "tables_dir"]
                    and signature.return_annotation in ("DataFrame", DataFrame)):
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="streamtally")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output")
    stream = sub.add_parser("click-stream", help="start the click statistics stream")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="broker list; needs the Spark Kafka connector")
    source.add_argument("--archive", help="folder where topic records land as Parquet files")
    stream.add_argument("--topics", default="course-access,course-access-app")
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--interval", default="30 seconds")
    stream.add_argument("--strict", action="store_true", help="fail a batch that holds a malformed line")
    stream.add_argument("--files-per-batch", type=int, default=256,
                        help="most archive files taken into one micro-batch")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, fn in all_jobs().items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return

    spark = build_session(args.master)
    if args.command == "run":
        all_jobs()[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)
        return

    from streamtally.sources.topics import archived_records, subscribe
    from streamtally.streaming.click_stats import ClickStats

    if args.brokers:
        records, repeats = subscribe(spark, args.brokers, args.topics), False
    else:
        records = archived_records(spark, args.archive, args.topics, max_files_per_trigger=args.files_per_batch)
        repeats = True
    query = ClickStats(spark, args.out).start(records, args.checkpoint, interval=args.interval,
                                              strict=args.strict, repeats=repeats)
    query.awaitTermination()


if __name__ == "__main__":
    main()
