"""Read and write keyed stream records using a Kafka-compatible broker or a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadflow.schemas import STREAM_RECORD

_KAFKA_SCHEME = "kafka://"

# A record ID packs the Kafka partition into its low bits and the offset into its high bits.
_PARTITION_BITS = 16

# Default maximum bytes per micro-batch. Any remaining backlog is deferred to later batches.
BATCH_BYTES = 4 << 30

# Estimated record size, needed because Kafka batches are limited by record count rather than bytes.
_RECORD_BYTES = 200


def file_stream_options(
    files_per_batch: int | None, batch_bytes: int | None
) -> dict[str, str | int]:
    """Build file stream options that never skip old files and limit batches by file count if given, else by bytes."""
    if files_per_batch:
        return {"maxFileAge": "36500d", "maxFilesPerTrigger": files_per_batch}
    return {"maxFileAge": "36500d"} | (
        {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = STREAM_RECORD,
    files_per_batch: int | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(files_per_batch, batch_bytes))
        .parquet(path)
    )


def _parse_kafka_address(address: str) -> tuple[dict[str, str], str]:
    servers, _, topic = address.removeprefix(_KAFKA_SCHEME).partition("/")
    return {"kafka.bootstrap.servers": servers}, topic


def read_records_stream(
    spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream records from ``kafka://SERVERS/TOPIC`` (requires Spark's Kafka connector) or from a Parquet folder."""
    if not source.startswith(_KAFKA_SCHEME):
        return read_parquet_stream(spark, source, batch_bytes=batch_bytes)
    kafka_options, topic = _parse_kafka_address(source)
    reader = spark.readStream.format("kafka").options(
        **kafka_options, subscribe=topic, startingOffsets="earliest"
    )
    reader = reader.option("maxOffsetsPerTrigger", max(batch_bytes // _RECORD_BYTES, 1))
    # Without minPartitions, each Kafka partition is decoded by a single task, regardless of load or cluster size.
    return from_kafka(
        reader.option("minPartitions", spark.sparkContext.defaultParallelism).load()
    )


def send_records(records_df: DataFrame, target: str) -> None:
    """Send keyed records to ``kafka://SERVERS/TOPIC``, or write them to a new Parquet folder for another producer.

    Kafka delivery is at-least-once: a retried task resends its records.
    """
    if not target.startswith(_KAFKA_SCHEME):
        records_df.write.parquet(target)
        return
    kafka_options, topic = _parse_kafka_address(target)
    to_kafka(records_df).write.format("kafka").options(
        **kafka_options, topic=topic
    ).save()


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to stream records. Assumes a single topic with log-append timestamps."""
    return kafka_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "record_id"
        ),
        F.col("partition").cast("string").alias("shard"),
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("partition_key"),
        F.col("timestamp").alias("arrival_time"),
        F.coalesce("value", F.lit(b"")).alias("payload"),
    )


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Convert keyed records to the schema expected by Spark's Kafka sink."""
    return records_df.select(
        F.col("partition_key").alias("key"), F.col("payload").alias("value")
    )
