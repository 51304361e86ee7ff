"""Message-topic sources and sinks (Apache Kafka).

The Kafka connector is a separate package of Spark; these functions need it on
the classpath (``spark.jars.packages``) and a reachable broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_COLUMNS = ["kafka_topic", "kafka_partition", "kafka_offset", "kafka_ts", "value"]


def as_topic_records(raw: DataFrame) -> DataFrame:
    """Connector rows (``topic, partition, offset, timestamp, value``) as
    ``kafka_topic, kafka_partition, kafka_offset, kafka_ts, value`` text records."""
    return raw.select(F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
                      F.col("value").cast("string").alias("value"))


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """A topic as a stream of text records.

    The first run starts at ``starting_offsets`` (the latest by default); later
    runs resume from the offsets stored in the query's checkpoint, so each
    record is delivered once per checkpoint.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return as_topic_records(reader.load())


def publish_records(records: DataFrame, topic: str, bootstrap_servers: str) -> None:
    """Write ``key`` (may be NULL) and ``value`` columns to ``topic``."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def stream_suffix(records: DataFrame, suffix: str = "--------hahahha") -> DataFrame:
    """Each message's value followed by ``suffix``; stateless, append mode."""
    return records.select(F.concat(F.col("value"), F.lit(suffix)).alias("value"))
