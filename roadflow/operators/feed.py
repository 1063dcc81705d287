"""Camera feed ingestion: encoding and decoding of keyed records and raw lines, plus delivery audits.

The decoders are stateless and work on both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.columns import (
    prevent_inlining,
    first_matching_label,
    is_true,
    is_blank,
)
from roadflow.functions.payloads import (
    is_single_value_sql,
    is_well_formed_sql,
    parse_sql,
    payload_text,
    serialize_reading,
    value_sql,
)
from roadflow.functions.times import (
    HOUR,
    KPI_WINDOW,
    MINUTE,
    to_micros,
    micros_between,
    period_start,
)
from roadflow.operators.readings import ACCEPTED, parse_event_time
from roadflow.operators.series import with_preceding_max

# Maximum clock skew between a camera and the broker for its readings to be trusted.
CLOCK_TOLERANCE = 4 * HOUR

# Landing partition for lines that may look valid even though their original payloads were corrupt.
DAMAGED_FOLDER = "/intact=false/"

LINE_STATUSES = ("blank", "malformed", "bad_time", ACCEPTED)
LATENESS_ALLOWANCES_MINUTES = (10, 60, 180, 240, 480, 1440)


def has_valid_partition_key() -> Column:
    """Return whether a reading's camera id is usable as a partition key."""
    return is_true(F.col("camera_id") != "")


def encode_keyed_records(readings: DataFrame) -> DataFrame:
    """Encode readings as ``partition_key`` and ``payload`` for the broker, dropping those without a valid key."""
    return readings.filter(has_valid_partition_key()).select(
        F.col("camera_id").alias("partition_key"), serialize_reading().alias("payload")
    )


def with_parsed_reading(df: DataFrame, json_text: Column) -> DataFrame:
    """Parse ``json_text`` and add ``well_formed``, the reading columns and ``event_time``."""
    decoded = (
        df.withColumn("json", json_text)
        .withColumn("parsed", prevent_inlining(F.expr(parse_sql("json"))))
        .withColumn(
            "well_formed",
            prevent_inlining(F.expr(is_well_formed_sql("parsed", "json"))),
        )
        .withColumn(
            "reading", F.when(F.col("well_formed"), F.expr(value_sql("parsed")))
        )
        .select(*df.columns, "well_formed", "reading.*")
    )
    return parse_event_time(decoded)


def decode_keyed_records(records: DataFrame) -> DataFrame:
    """Decode each record's payload. Malformed payloads are flagged and yield nulls instead of failing the job."""
    return with_parsed_reading(
        records, F.try_validate_utf8(F.col("payload").cast("string"))
    )


def readings_from_records(records: DataFrame) -> DataFrame:
    """Decode records and keep the well-formed ones with a parseable timestamp."""
    return decode_keyed_records(records).filter(F.col("event_time").isNotNull())


def is_early(tolerance: timedelta = CLOCK_TOLERANCE) -> Column:
    """Return whether a decoded record's event time is more than ``tolerance`` after its arrival time."""
    return micros_between("arrival_time", "event_time") > to_micros(tolerance)


def is_late(tolerance: timedelta = CLOCK_TOLERANCE) -> Column:
    """Return whether a decoded record arrived more than ``tolerance`` after its event time."""
    return micros_between("event_time", "arrival_time") > to_micros(tolerance)


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode each raw ``line`` and set ``verdict`` to one of ``LINE_STATUSES``."""
    json_text = F.when(
        ~F.col("file_name").contains(DAMAGED_FOLDER), F.try_validate_utf8("line")
    )
    status = first_matching_label(
        {
            "blank": is_blank("line"),
            "malformed": ~F.col("well_formed"),
            "bad_time": F.col("event_time").isNull(),
        },
        otherwise=ACCEPTED,
    )
    return with_parsed_reading(lines, json_text).withColumn("verdict", status)


def readings_from_lines(lines: DataFrame) -> DataFrame:
    """Decode raw lines and keep the well-formed ones with a parseable timestamp."""
    return decode_lines(lines).filter(F.col("event_time").isNotNull())


def ingest_audit(lines: DataFrame) -> DataFrame:
    """Count the lines of each raw file, in total and by status."""
    status_counts = [
        F.count_if(F.col("verdict") == status).alias(f"{status}_lines")
        for status in LINE_STATUSES
    ]
    return (
        decode_lines(lines)
        .groupBy("file_name")
        .agg(F.count("*").alias("total_lines"), *status_counts)
    )


def discover_fields(lines: DataFrame) -> DataFrame:
    """Infer the top-level fields and their types from lines that contain a single JSON object.

    ``field_type`` is bigint, double, boolean, array, struct or string, which is also the fallback for mixed types.
    ``column_type`` is the equivalent Spark DDL type, including the nested types of arrays and structs.
    """
    field_values = (
        lines.select(
            "line",
            prevent_inlining(F.expr(parse_sql("line", "map<string, variant>"))).alias(
                "parsed"
            ),
        )
        .filter(is_single_value_sql("parsed", "line"))
        .select(F.explode(F.expr(value_sql("parsed"))).alias("field_name", "value"))
        .filter(F.col("value").isNotNull() & ~F.is_variant_null("value"))
    )
    value_type = F.col("kind")
    type_stats = (
        field_values.withColumn(
            "kind", F.substring_index(F.schema_of_variant("value"), "<", 1)
        )
        .groupBy("field_name", "kind")
        .agg(
            F.count("*").alias("lines"),
            F.schema_of_variant_agg(
                F.when(value_type.isin("ARRAY", "OBJECT"), F.col("value"))
            ).alias("shape"),
        )
    )
    field_type = first_matching_label(
        {
            "bigint": F.bool_and(value_type == "BIGINT"),
            "double": F.bool_and(
                value_type.isin("BIGINT", "DOUBLE") | value_type.startswith("DECIMAL")
            ),
            "boolean": F.bool_and(value_type == "BOOLEAN"),
            "array": F.bool_and(value_type == "ARRAY"),
            "struct": F.bool_and(value_type == "OBJECT"),
        },
        otherwise="string",
    )
    fields = type_stats.groupBy("field_name").agg(
        field_type.alias("field_type"),
        F.sum("lines").alias("filled_lines"),
        F.sum(F.when(value_type == "STRING", F.col("lines")).otherwise(0)).alias(
            "text_lines"
        ),
        F.max("shape").alias("shape"),
    )
    nested_type = F.regexp_replace("shape", r"(?<![\w`])OBJECT<", "STRUCT<")
    nested_type = F.regexp_replace(
        nested_type, r"(?<![\w`])(VOID|VARIANT)(?=[,>])", "STRING"
    )
    column_type = F.when(
        F.col("field_type").isin("array", "struct"), nested_type
    ).otherwise(F.col("field_type"))
    return fields.withColumn("column_type", column_type).drop("shape")


def reconcile_delivery(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Return lines whose sent and landed counts differ, labelled ``lost``, ``doubled`` or ``unknown``.

    Uses a union and one aggregation instead of a join, so a line sent millions of times is
    partially aggregated before the shuffle.
    """
    payload_lines = F.split(F.replace(payload_text("payload"), F.lit("\r")), "\n")
    sent = records.select(
        F.explode(payload_lines).alias("line"), F.lit(True).alias("was_sent")
    )
    landed = lines.select("line", F.lit(False).alias("was_sent"))
    status = first_matching_label(
        {"lost": F.col("landed") < F.col("sent"), "unknown": F.col("sent") == 0},
        otherwise="doubled",
    )
    return (
        sent.unionByName(landed)
        .filter(~is_blank("line"))
        .groupBy("line")
        .agg(
            F.count_if("was_sent").alias("sent"),
            F.count_if(~F.col("was_sent")).alias("landed"),
        )
        .filter(F.col("sent") != F.col("landed"))
        .withColumn("verdict", status)
    )


def arrival_lateness(
    records: DataFrame, allowances_minutes: Sequence[int] = LATENESS_ALLOWANCES_MINUTES
) -> DataFrame:
    """Count the late readings and affected KPI windows for each candidate watermark delay.

    A reading's lag is how far its event time trails the maximum event time of earlier arrivals
    across all shards. Readings from clocks that run too far ahead are excluded.
    """
    readings = (
        readings_from_records(records)
        .filter(~is_early())
        .select("arrival_time", "record_id", "zone", "event_time")
    )
    lag = micros_between("event_time", "newest_before")
    late_cols = {minutes: f"late_{minutes}" for minutes in allowances_minutes}
    window_counts = (
        with_preceding_max(
            readings, ("arrival_time", "record_id"), "event_time", "newest_before"
        )
        .groupBy("zone", period_start("event_time", KPI_WINDOW))
        .agg(
            F.count("*").alias("readings"),
            *[
                F.count_if(lag > to_micros(minutes * MINUTE)).alias(name)
                for minutes, name in late_cols.items()
            ],
        )
    )
    allowance_stats = [
        F.struct(
            F.lit(minutes).alias("allowance_minutes"),
            F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
            F.coalesce(F.sum(name), F.lit(0)).alias("late_readings"),
            F.count_if(F.col(name) > 0).alias("affected_windows"),
        )
        for minutes, name in late_cols.items()
    ]
    return window_counts.agg(F.array(*allowance_stats).alias("outcomes")).select(
        F.inline("outcomes")
    )
