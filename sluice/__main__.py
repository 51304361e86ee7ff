"""Command-line entry: ``python -m sluice <job> --data DIR [options]``.

Jobs:
  top-products      top-n product names per area with city shares (the flagship report)
  blacklist-stream  the click-fraud blacklist stream from a Kafka topic into a JDBC store
"""

from __future__ import annotations

import argparse
import sys

from sluice.session import build_session


def _top_products(args) -> None:
    from sluice.plans.clicks import top_products_by_area

    spark = build_session("sluice-top-products", master=args.master)
    report = top_products_by_area(spark, args.data, n=args.n, database=args.database)
    if args.out:
        report.write.mode("errorifexists").parquet(args.out)
    else:
        report.orderBy("area", "rank", "product_name").show(args.show, truncate=False)


def _blacklist_stream(args) -> None:
    from sluice.sources.kafka import stream_kafka
    from sluice.streaming.blacklist import start_blacklist_stream
    from sluice.streaming.click_store import ClickStateStore

    spark = build_session("sluice-blacklist", master=args.master)
    props = dict(p.split("=", 1) for p in args.jdbc_property)
    store = ClickStateStore(spark, args.jdbc_url, props)
    store.create_tables()
    records = stream_kafka(spark, args.brokers, args.topic)
    query = start_blacklist_stream(records, store, args.checkpoint, args.quarantine,
                                   threshold=args.threshold, batch_seconds=args.batch_seconds)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sluice")
    parser.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    sub = parser.add_subparsers(dest="job", required=True)

    top = sub.add_parser("top-products", help="top products per area with city shares")
    top.add_argument("--data", required=True, help="folder with user_visit_action, product_info, city_info")
    top.add_argument("--n", type=int, default=3)
    top.add_argument("--database", default="shop")
    top.add_argument("--out", help="write the report here as Parquet instead of printing it")
    top.add_argument("--show", type=int, default=50)
    top.set_defaults(run=_top_products)

    bl = sub.add_parser("blacklist-stream", help="click-fraud blacklist from a Kafka topic")
    bl.add_argument("--brokers", required=True)
    bl.add_argument("--topic", required=True)
    bl.add_argument("--jdbc-url", required=True)
    bl.add_argument("--jdbc-property", action="append", default=[], help="key=value, repeatable")
    bl.add_argument("--checkpoint", required=True, help="shared folder for the stream checkpoint")
    bl.add_argument("--quarantine", required=True, help="shared folder for records that do not parse")
    bl.add_argument("--threshold", type=int, default=100)
    bl.add_argument("--batch-seconds", type=int, default=5)
    bl.set_defaults(run=_blacklist_stream)

    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main(sys.argv[1:])
