"""Run the live detector until it is stopped.

    python -m gatewarden.streaming WAREHOUSE CHECKPOINTS --broker HOST:PORT [--topic NAME]
    python -m gatewarden.streaming WAREHOUSE CHECKPOINTS --folder PATH

Reads request records from a topic, or from a folder in which they land as
Parquet, and keeps the request log, the dead letters and the alert table under
WAREHOUSE up to date. Started again with the same CHECKPOINTS, it goes on where it
stopped. A topic needs Spark's Kafka connector on the classpath (`--packages`).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from gatewarden.session import configure
from gatewarden.sources.topics import broker_records, broker_stream
from gatewarden.sources.warehouse import Warehouse
from gatewarden.streaming.jobs import StreamPaths, start_pipeline
from gatewarden.streaming.sources import message_files


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, start the detector and wait for it."""
    parser = argparse.ArgumentParser(prog="gatewarden.streaming", description=__doc__.split("\n")[0])
    parser.add_argument("warehouse", help="folder of the stored tables")
    parser.add_argument("checkpoints", help="folder of the streams' progress")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--broker", help="bootstrap servers of the broker")
    source.add_argument("--folder", help="folder in which records land as Parquet")
    parser.add_argument("--topic", default="api-raw-logs")
    parser.add_argument("--starting", default="latest", help="where a new stream starts in the topic")
    parser.add_argument("--interval", default="10 seconds", help="time between micro-batches")
    parser.add_argument("--drain", action="store_true", help="process what has arrived, then stop")
    parser.add_argument("--console", action="store_true", help="also print every changed alert")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName("gatewarden-detector").getOrCreate())
    if args.broker:
        messages = broker_records(broker_stream(spark, args.broker, args.topic, args.starting))
    else:
        messages = message_files(spark, args.folder)
    trigger = {"availableNow": True} if args.drain else {"processingTime": args.interval}
    queries = start_pipeline(messages, StreamPaths(Warehouse(args.warehouse), args.checkpoints), trigger=trigger, console_updates=args.console)
    try:
        if args.drain:
            for query in queries:
                query.awaitTermination()
        else:
            spark.streams.awaitAnyTermination()  # one failed query ends the detector
    finally:
        for query in queries:
            query.stop()


if __name__ == "__main__":
    main()
