"""Schemas for the data that the library reads and writes."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A raw camera reading. The timestamp is an unparsed string.
READING = _schema(
    camera_id=StringType(),
    timestamp=StringType(),
    zone=StringType(),
    vehicle_count=LongType(),
    avg_speed=DoubleType(),
    congestion_index=DoubleType(),
    status=StringType(),
)

# A keyed stream record. The payload is normally a JSON-encoded reading.
STREAM_RECORD = _schema(
    record_id=LongType(),
    shard=StringType(),
    partition_key=StringType(),
    arrival_time=TimestampType(),
    payload=BinaryType(),
)

# One line of a text file.
FILE_LINE = _schema(file_name=StringType(), line_no=LongType(), line=StringType())

# A camera registry entry.
CAMERA = _schema(
    camera_id=StringType(),
    zone=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    installation_year=IntegerType(),
)

# KPIs for one zone and one half-open 5-minute window.
KPI = _schema(
    zone=StringType(),
    avg_speed=DoubleType(),
    vehicle_count_total=LongType(),
    rolling_congestion_index=DoubleType(),
    critical_flag=StringType(),
    window_start=TimestampType(),
    window_end=TimestampType(),
)

# One row that a run upserts into the KPI table.
KPI_RUN = _schema(
    run_time=TimestampType(), **{field.name: field.dataType for field in KPI}
)

# Access grants for a reader group: row-level (one zone or all zones) and column-level (one column of a table).
ZONE_GRANT = _schema(
    reader_group=StringType(), zone=StringType(), all_zones=BooleanType()
)
COLUMN_GRANT = _schema(
    reader_group=StringType(), table_name=StringType(), column_name=StringType()
)

# Composite key of the KPI table and other tables aggregated by zone and time window.
ZONE_WINDOW = ("zone", "window_start")
