"""Parsing and serialization of the wire format: one single-line JSON object per reading.

Spark's JSON parser is lenient: it stops after the first of two objects and coerces numbers to
strings in string fields. These expressions accept exactly one correctly typed object. They
are built as SQL strings so that catalog views can use them too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from roadflow.functions.columns import ColumnOrName, column
from roadflow.functions.measures import finite_or_null
from roadflow.schemas import READING

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"

_TEXT_FIELDS = [field.name for field in READING if field.dataType == StringType()]

# Matches a JSON object, array, boolean or number that has been coerced to a string.
_NON_STRING_JSON_PATTERN = r"\A(?:[{\[]|(?:true|false|[-0-9][-+0-9.eE]*+)\z)"


def parse_sql(json_col: str, value_type: str = READING.simpleString()) -> str:
    """Build SQL that wraps ``json_col`` in an envelope and parses it, for the functions below to unpack.

    The envelope ends with a checksum of the input. The parser only reaches it if the input is a
    complete JSON value with no trailing content.
    """
    envelope = f"""concat('{{"items":[', {json_col}, ',null],"seal":', crc32(cast({json_col} AS binary)), '}}')"""
    return f"from_json({envelope}, 'items array<{value_type}>, seal bigint, fault string', {_STRICT_JSON_OPTIONS})"


def value_sql(parsed: str) -> str:
    """Build SQL that extracts the first value from a parsed envelope."""
    return f"get({parsed}.items, 0)"


def is_single_value_sql(parsed: str, json_col: str) -> str:
    """Build a SQL predicate checking that ``json_col`` holds exactly one value of the parsed type."""
    return (
        f"{parsed}.fault IS NULL AND size({parsed}.items) = 2 AND {value_sql(parsed)} IS NOT NULL"
        f" AND get({parsed}.items, 1) IS NULL AND {parsed}.seal = crc32(cast({json_col} AS binary))"
    )


def is_well_formed_sql(parsed: str, json_col: str) -> str:
    """Build a SQL predicate that is true if ``json_col`` is exactly one correctly typed reading, else false.

    The input is reparsed as a variant, which preserves the original JSON types, only when a
    string field looks like a coerced non-string value.
    """
    type_mismatch = " OR ".join(
        f"({value_sql(parsed)}.{name} RLIKE r'{_NON_STRING_JSON_PATTERN}' AND"
        f" schema_of_variant(try_variant_get(try_parse_json({json_col}), '$.{name}')) IS DISTINCT FROM 'STRING')"
        for name in _TEXT_FIELDS
    )
    return f"CASE WHEN {is_single_value_sql(parsed, json_col)} THEN ({type_mismatch}) IS NOT TRUE ELSE false END"


def well_formed_readings_sql(lines_query: str) -> str:
    """Build a query that selects the well-formed readings from the ``value`` column of ``lines_query``."""
    return f"""SELECT inline(array({value_sql("parsed")}))
        FROM ({lines_query})
        LATERAL VIEW explode(array({parse_sql("value")})) AS parsed
        WHERE is_valid_utf8(value) AND {is_well_formed_sql("parsed", "value")}"""


def serialize_reading() -> Column:
    """Serialize the reading columns as newline-terminated UTF-8 JSON. JSON has no NaN, so it becomes null."""
    fields = [
        (
            finite_or_null(f.name).alias(f.name)
            if f.dataType == DoubleType()
            else F.col(f.name)
        )
        for f in READING
    ]
    return F.concat(
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), F.lit("\n")
    ).cast("binary")


def payload_text(payload: ColumnOrName) -> Column:
    """Decode a payload as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(column(payload).cast("string"))


def payload_line(payload: ColumnOrName) -> Column:
    """Convert a payload to one line, stripping trailing line breaks and replacing embedded ones with spaces."""
    trimmed = F.rtrim(payload_text(payload), F.lit("\r\n"))
    return F.replace(
        F.replace(trimmed, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
    )


def line_masks_corruption(payload: ColumnOrName) -> Column:
    """Check whether ``payload_line`` could make malformed JSON appear valid.

    This happens with invalid UTF-8 or an unescaped line break inside a JSON string.
    """
    text = column(payload).cast("string")
    trimmed = F.rtrim(text, F.lit("\r\n"))
    open_string_pattern = r'"(?:[^"\\\r\n]++|\\[^\r\n])*+'
    has_newline_in_string = trimmed.rlike(
        rf'\A(?:[^"]++|{open_string_pattern}")*+{open_string_pattern}\\?[\r\n]'
    )
    return ~F.is_valid_utf8(text) | (
        (trimmed.contains("\n") | trimmed.contains("\r")) & has_newline_in_string
    )
