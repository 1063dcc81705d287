"""Parse the manually maintained camera CSV sheets and upsert them into the camera register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.columns import (
    prevent_inlining,
    first_matching_label,
    is_true,
    is_blank,
)
from roadflow.schemas import CAMERA

_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "wrong_shape"}

# Spark's casts would also accept literals such as NaN, and padded or suffixed numbers.
_NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_INTEGER = r"\A[+-]?\d+\z"

_VALUE_COLUMNS = CAMERA.names[1:]


def parse_camera_sheets(lines: DataFrame) -> DataFrame:
    """Parse the numbered lines of camera sheets, skipping headers and blank lines.

    Adds the register's columns in their declared types, and a ``fault`` that is null for valid lines.
    """
    string_schema = ", ".join(
        f"{name} string" for name in [*CAMERA.names, "wrong_shape"]
    )
    parsed = lines.filter((F.col("line_no") > 1) & ~is_blank("line")).withColumn(
        "fields",
        prevent_inlining(F.from_csv("line", F.lit(string_schema), _CSV_OPTIONS)),
    )
    raw = F.col("fields")
    typed = {field.name: raw[field.name].try_cast(field.dataType) for field in CAMERA}

    def is_invalid(name: str, pattern: str, limit: int) -> Column:
        return raw[name].isNotNull() & ~is_true(
            raw[name].rlike(pattern) & typed[name].between(-limit, limit)
        )

    error_reason = first_matching_label(
        {
            "wrong_field_count": raw["wrong_shape"].isNotNull(),
            "no_camera_id": raw["camera_id"].isNull(),
            "bad_latitude": is_invalid("latitude", _NUMBER, 90),
            "bad_longitude": is_invalid("longitude", _NUMBER, 180),
            "bad_installation_year": is_invalid(
                "installation_year", _INTEGER, 2**31 - 1
            ),
        }
    )
    return parsed.withColumns({**typed, "fault": error_reason}).drop("fields")


def latest_entries(sheet_lines: DataFrame) -> DataFrame:
    """Return the latest valid entry for each camera, ordered by file name and then line number."""
    return (
        sheet_lines.filter(F.col("fault").isNull())
        .groupBy("camera_id")
        .agg(
            F.max_by(F.struct(*_VALUE_COLUMNS), F.struct("file_name", "line_no")).alias(
                "entry"
            )
        )
        .select("camera_id", "entry.*")
    )


def upsert_register(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the register by camera id; no rows are deleted.

    ``change`` is ``inserted``, ``updated``, ``unchanged``, or ``kept`` for cameras missing from ``updates``.
    """
    old, new = F.col("old"), F.col("new")
    change_type = first_matching_label(
        {"inserted": old.isNull(), "kept": new.isNull(), "unchanged": old == new},
        otherwise="updated",
    )
    return (
        register.select("camera_id", F.struct(*_VALUE_COLUMNS).alias("old"))
        .join(
            updates.select("camera_id", F.struct(*_VALUE_COLUMNS).alias("new")),
            "camera_id",
            "full",
        )
        .select(
            "camera_id",
            F.coalesce(new, old).alias("entry"),
            change_type.alias("change"),
        )
        .select("camera_id", "entry.*", "change")
    )
