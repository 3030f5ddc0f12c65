"""Run one job over a data folder and write its result as Parquet to a new folder.

    python -m shoplens JOB DATA_DIR OUT_PATH [--master local[8]]
    python -m shoplens --list

The live jobs (dashboard, live_metrics, live_audiences) read the input topics, print
their results, append them to OUT_PATH and resume from their checkpoint folder:

    python -m shoplens dashboard DATA_DIR OUT_PATH --checkpoint FOLDER
        [--kafka-servers HOST:PORT] [--continuous]

With --kafka-servers the topics are read from Kafka and DATA_DIR is not used.
"""

from __future__ import annotations

import argparse
import sys

from shoplens.plans import audiences, history, messages, planning, reports, streams
from shoplens.session import build_session
from shoplens.streaming import runners

JOB_MODULES = (history, audiences, messages, reports, planning, streams)
HELPERS = {"usable", "metric_events", "session_events", "scanned", "summaries", "features",
           "arrival_events", "state_after", "resume_audiences",
           "route_events", "write_topic_files", "train_purchase_intent", "write_hourly", "upsert_hourly"}

LIVE_JOBS = {"dashboard": runners.run_dashboard, "live_metrics": runners.run_metrics_console,
             "live_audiences": runners.run_audience_console}


def jobs() -> dict:
    """Every job function of the form ``job(spark, data_dir) -> DataFrame``."""
    out = {}
    for mod in JOB_MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if (callable(fn) and not name.startswith("_") and name not in HELPERS
                    and getattr(fn, "__module__", "") == mod.__name__):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint", help="checkpoint folder of a live job")
    parser.add_argument("--kafka-servers", help="read a live job's topics from Kafka")
    parser.add_argument("--continuous", action="store_true",
                        help="keep a live job running instead of stopping at the end of its input")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted({**registry, **LIVE_JOBS})))
        return 0
    live = LIVE_JOBS.get(args.job)
    if not (live or args.job in registry) or not args.data_dir or not args.out_path:
        parser.error("give a known JOB, a DATA_DIR and an OUT_PATH")
    if live and not args.checkpoint:
        parser.error("a live job needs a --checkpoint folder")
    spark = build_session(f"shoplens-{args.job}", master=args.master)
    if live:
        live(spark, args.data_dir, args.out_path, args.checkpoint,
             kafka_servers=args.kafka_servers, available_now=not args.continuous)
    else:
        registry[args.job](spark, args.data_dir).write.parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
