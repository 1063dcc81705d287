"""Repair camera ids and zones using the register, so that readings count towards the right zone's KPIs.

Names are matched exactly everywhere else, so a padded id matches no camera and a lowercase zone gets separate KPIs.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.columns import is_blank
from roadflow.operators.joins import join_on_key
from roadflow.operators.readings import with_finite_measures
from roadflow.session import materialize_as_parquet

_RAW_COLUMNS = {"camera_id": "raw_camera_id", "zone": "raw_zone"}


def normalize_name(column: str) -> Column:
    """Trim, lowercase and NFC-normalize a name column; blank names become null.

    Names match if their normalized forms are equal. NFC requires a Python UDF, so use this on distinct names only.
    """

    @F.arrow_udf("string")
    def normalize(names: pa.Array) -> pa.Array:
        trimmed = ((text or "").strip(" ") for text in names.to_pylist())
        return pa.array(
            [unicodedata.normalize("NFC", text.lower()) or None for text in trimmed],
            pa.string(),
        )

    # Mark the UDF as nondeterministic so that it is not re-evaluated for a join's null filter.
    return normalize.asNondeterministic()(F.make_valid_utf8(column))


def _with_canonical_spelling(
    rows: DataFrame, column: str, spellings: DataFrame
) -> DataFrame:
    """Add ``respelt``: the canonical spelling of ``column`` from ``spellings``, or the original value if unmatched."""
    joined = rows.withColumn("plain", normalize_name(column)).join(
        spellings.toDF("plain", "respelt"), "plain", "left"
    )
    return joined.withColumn("respelt", F.coalesce("respelt", column)).drop("plain")


def build_name_corrections(readings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Map each ``raw_camera_id`` and ``raw_zone`` pair that needs repair to its corrected ``camera_id`` and ``zone``.

    An unregistered id becomes the first registered id with the same normalized form. A blank zone is filled from the
    resolved camera. Every zone then takes the matching spelling used by the most cameras, or the first on a tie, so a
    reported zone is only canonicalized, never reassigned. "First" refers to code point order.
    """
    register = cameras.select(
        "camera_id", F.when(~is_blank("zone"), F.col("zone")).alias("zone")
    )
    camera_zones = register.groupBy("camera_id").agg(F.min("zone").alias("home"))
    id_lookup = (
        camera_zones.select(normalize_name("camera_id").alias("plain"), "camera_id")
        .groupBy("plain")
        .agg(F.min("camera_id"))
    )
    zone_lookup = (
        register.groupBy("zone").count().withColumn("plain", normalize_name("zone"))
    )
    zone_lookup = zone_lookup.groupBy("plain").agg(
        F.min(F.struct(-F.col("count"), "zone"))["zone"]
    )

    reported = (
        readings.select(*_RAW_COLUMNS).distinct().withColumnsRenamed(_RAW_COLUMNS)
    )
    with_exact_ids = reported.join(
        camera_zones.select("camera_id"),
        F.col("raw_camera_id") == F.col("camera_id"),
        "left",
    )
    with_resolved_ids = _with_canonical_spelling(
        with_exact_ids, "raw_camera_id", id_lookup
    ).withColumn("camera_id", F.coalesce("camera_id", "respelt"))
    zone = F.coalesce(F.when(is_blank("raw_zone"), F.col("home")), "raw_zone")
    with_zones = (
        with_resolved_ids.drop("respelt")
        .join(camera_zones, "camera_id", "left")
        .withColumn("zone", zone)
    )
    corrections = _with_canonical_spelling(with_zones, "zone", zone_lookup).select(
        *_RAW_COLUMNS.values(), "camera_id", F.col("respelt").alias("zone")
    )
    return corrections.filter("NOT (camera_id <=> raw_camera_id AND zone <=> raw_zone)")


def repair_readings(readings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Apply ``build_name_corrections`` to the readings, keeping the raw names and nulling non-finite measures.

    Readings are joined once, to only the pairs that change. Spark broadcasts those if they are small enough, and
    otherwise splits the skewed partitions of high-volume cameras. The name correction is idempotent.
    """
    corrections = build_name_corrections(readings, cameras).select(
        *_RAW_COLUMNS.values(), F.struct(*_RAW_COLUMNS).alias("repaired")
    )
    columns = [name for name in readings.columns if name not in _RAW_COLUMNS.values()]
    reported = with_finite_measures(readings).withColumns(
        {raw: F.col(name) for name, raw in _RAW_COLUMNS.items()}
    )
    joined = join_on_key(
        reported,
        materialize_as_parquet(corrections),
        list(_RAW_COLUMNS.values()),
        "left",
    )
    repaired = F.col("repaired")
    corrected_names = {
        name: F.when(repaired.isNull(), F.col(name)).otherwise(repaired[name])
        for name in _RAW_COLUMNS
    }
    return joined.withColumns(corrected_names).select(*columns, *_RAW_COLUMNS.values())
