"""JSON serialization for documents whose count field can be an integer, a decimal or null in each entry.

``to_json`` supports only one type per field and would serialize the count 50 as 50.0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    format_string,
    lit,
    regexp_replace,
    to_json,
    when,
)

from doortally.functions import ColumnLike, to_column
from doortally.functions.counts import as_count, finite, is_fractional


def json_object(**fields: Column) -> Column:
    """Build a JSON object from already serialized values, preserving argument order."""
    parts = []
    for name, json_value in fields.items():
        separator = "," if parts else "{"
        parts += [lit(f'{separator}"{name}":'), json_value]
    return concat(*parts, lit("}"))


def json_array(items: ColumnLike) -> Column:
    """Build a JSON array from an array column of already serialized values."""
    return concat(lit("["), array_join(items, ","), lit("]"))


def json_string(text: ColumnLike) -> Column:
    """Serialize a string, escaping only quotes, backslashes and control characters. Hex escapes are lowercase."""
    escaped = btrim(to_json(array(text)), lit("[]"))
    for digit in "ABCDEF":
        escaped = regexp_replace(
            escaped, rf"(?<!\\)((?:\\\\)*+\\u00[01]){digit}", f"$1{digit.lower()}"
        )
    return when(to_column(text).rlike(r'[\x00-\x1F"\\]'), escaped).otherwise(
        concat(lit('"'), text, lit('"'))
    )


def json_count(value: ColumnLike, as_decimal: Column | None = None) -> Column:
    """Serialize a count as null if non-finite, as an integer if whole, and otherwise as the shortest decimal.

    Where ``as_decimal`` is true, whole counts also keep a decimal point, as in 19.0.
    """
    value = to_column(value).cast("double")
    int_str = coalesce(as_count(value).cast("string"), format_string("%.0f", value))
    if as_decimal is not None:
        int_str = concat(int_str, when(as_decimal, ".0").otherwise(""))
    return (
        when(finite(value).isNull(), "null")
        .when(is_fractional(value), _format_decimal(value))
        .otherwise(int_str)
    )


def _format_decimal(value: Column) -> Column:
    """Format a decimal to match the feed, which uses scientific notation only below 0.0001.

    The JVM uses scientific notation for any magnitude outside 0.001 to 10 million.
    """
    text = value.cast("string")
    fixed = regexp_replace(value.try_cast("decimal(38,22)").cast("string"), "0+$", "")
    scientific = regexp_replace(
        regexp_replace(text, r"E-(\d)$", "E-0$1"), r"(\.0)?E", "e"
    )
    return (
        when(F.abs(value).between(1e-3, 1e7), text)
        .when(F.abs(value) < 1e-4, scientific)
        .otherwise(fixed)
    )
