"""Run a named job over a data folder.

    python -m tagpulse list
    python -m tagpulse run JOB DATA_DIR [--out PATH] [--show N] [--master URL]
    python -m tagpulse live DATA_DIR WORK_DIR [--push URL] [--master URL]

With ``--out`` the result is written as Parquet (overwriting PATH) by the
executors; otherwise the first N rows are shown. ``live`` follows the relay
lines every 2 seconds until stopped: it prints each topic-sentiment result,
stores it under WORK_DIR and posts it to the dashboard at URL. Started again
with the same WORK_DIR it goes on where it stopped.
"""

from __future__ import annotations

import argparse
import sys

from tagpulse.jobs import JOBS
from tagpulse.plans.streams import start_line_topic_sentiment
from tagpulse.session import build_session
from tagpulse.streaming.sinks import http_transport


def main(argv: list | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tagpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    live = sub.add_parser("live", help="follow the relay lines until stopped")
    live.add_argument("data_dir")
    live.add_argument("work_dir")
    live.add_argument("--push", metavar="URL")
    live.add_argument("--master")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    spark = build_session(args.master)
    if args.command == "live":
        transport = http_transport(args.push) if args.push else None
        query, _ = start_line_topic_sentiment(spark, args.data_dir, args.work_dir, transport=transport, on_error="log", printer=print)
        query.awaitTermination()
        return 0
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
