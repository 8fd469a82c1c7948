"""Command-line launchers for the lake jobs.

    python -m txlake.jobs backfill --records DUMP.parquet --lake ROOT [--write-id N]
    python -m txlake.jobs stream   --bootstrap HOST:PORT --lake ROOT --checkpoint DIR [--topic transactions]
    python -m txlake.jobs validate --bootstrap HOST:PORT --out DIR --checkpoint DIR [--dlq-topic transactions.dlq]
    python -m txlake.jobs reports  --lake ROOT

``stream`` and ``validate`` need the Kafka connector on the classpath. The
session is taken from the environment (``spark-submit`` settings), so cluster
options such as ``spark.checkpoint.dir`` come from there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from txlake.plans.lake_io import build_lake, lake_reports
from txlake.plans.medallion import MedallionPlan
from txlake.sinks.topics import kafka_sink
from txlake.sources.records import kafka_source, read_records
from txlake.streaming.medallion import MedallionStream
from txlake.streaming.validator import DLQ_TOPIC, DeadLetterStream


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m txlake.jobs", description="Medallion lake jobs")
    sub = p.add_subparsers(dest="job", required=True)
    b = sub.add_parser("backfill", help="build every layer from a recorded topic")
    b.add_argument("--records", required=True)
    b.add_argument("--lake", required=True)
    b.add_argument("--write-id", type=int, default=0)
    s = sub.add_parser("stream", help="run the streaming medallion job on a live topic")
    s.add_argument("--bootstrap", required=True)
    s.add_argument("--topic", default="transactions")
    s.add_argument("--lake", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--starting-offsets", default="latest", choices=["latest", "earliest"])
    s.add_argument("--max-offsets-per-trigger", type=int, default=None)
    s.add_argument("--trigger-seconds", type=int, default=10)
    v = sub.add_parser("validate", help="run the strict validator with a dead-letter topic")
    v.add_argument("--bootstrap", required=True)
    v.add_argument("--topic", default="transactions")
    v.add_argument("--dlq-topic", default=DLQ_TOPIC)
    v.add_argument("--out", required=True)
    v.add_argument("--checkpoint", required=True)
    v.add_argument("--starting-offsets", default="latest", choices=["latest", "earliest"])
    r = sub.add_parser("reports", help="print the reports over whichever layers a lake holds")
    r.add_argument("--lake", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"txlake-{args.job}").getOrCreate()
    if args.job == "backfill":
        build_lake(MedallionPlan(read_records(spark, args.records)), args.lake, args.write_id)
    elif args.job == "stream":
        source = kafka_source(spark, args.bootstrap, args.topic, args.starting_offsets, args.max_offsets_per_trigger)
        job = MedallionStream(args.lake, trigger_seconds=args.trigger_seconds, batch_key="trigger")
        job.start(source, args.checkpoint, query_name="medallion").awaitTermination()
    elif args.job == "validate":
        source = kafka_source(spark, args.bootstrap, args.topic, args.starting_offsets)

        def publish(letters, _batch_id):
            kafka_sink(letters, args.bootstrap, args.dlq_topic)

        DeadLetterStream(args.out, publish=publish).start(source, args.checkpoint).awaitTermination()
    else:
        found = lake_reports(spark, args.lake)
        for name, df in found.items():
            print(f"\n== {name}")
            df.show(50, truncate=False)
        if not found:
            print("no layers written yet")
    return 0


if __name__ == "__main__":
    sys.exit(main())
