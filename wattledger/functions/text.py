"""Column expressions for cleaning free text and parsing identifiers."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    greatest,
    instr,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_substr,
    substr,
    substring,
    substring_index,
    when,
)

from wattledger.functions import ColumnLike, as_column, is_true

# All characters with the Unicode White_Space property. Spark's default trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    text = as_column(text)
    return when(_is_trimmed(text), text).otherwise(btrim(text, lit(WHITE_SPACE)))


def clean_text(text: ColumnLike, placeholders: tuple[str, ...] = ()) -> Column:
    """Trim whitespace and convert empty strings and missing-value placeholders to null."""
    text = as_column(text)
    trimmed = btrim(text, lit(WHITE_SPACE))
    return reduce(
        nullif,
        map(lit, placeholders),
        when(_is_trimmed(text), text).when(trimmed != "", trimmed),
    )


def _is_trimmed(text: Column) -> Column:
    """Return whether the text starts and ends with a visible ASCII character, as nearly all values do.

    Trimming a custom character set scans the entire string. Checking the first and last bytes lets most values skip
    that scan.
    """
    last_byte = substring(text.cast("binary"), -1, 1).cast("string")
    return (least(text, last_byte) >= "!") & (greatest(text, last_byte) < "\x7f")


def cast_if_matches(text: Column, pattern: str, data_type) -> Column:
    """Cast text that fully matches ``pattern``, otherwise return null. Spark's casts alone are far more lenient."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_padded(text: ColumnLike, pattern: str, data_type) -> Column:
    """Cast the first capture group of a full match, ignoring surrounding whitespace. Return null if there is no match.

    A single regex match both trims and validates. Non-matching values become null before the cast, which would
    otherwise incur the cost of an exception for each one.
    """
    padding = f"[{WHITE_SPACE}]*+"
    extracted = regexp_extract(text, rf"\A{padding}{pattern}{padding}\z", 1)
    return nullif(extracted, lit("")).try_cast(data_type)


def trailing_number(name: ColumnLike) -> Column:
    """Extract the trailing digits of a name as a bigint. Return null if there are none or they overflow 64 bits."""
    return regexp_substr(as_column(name), lit(r"(?<![0-9])[0-9]++\z")).try_cast(
        "bigint"
    )


def has_paid_status(status: ColumnLike = "status") -> Column:
    """Return whether the status is "paid" (case-insensitive)."""
    return is_true(lower(status) == "paid")


def node_type(node: ColumnLike) -> Column:
    """Extract the type from a ``type#id`` graph node, or the full string if it has no ``#``, in lowercase."""
    return lower(substring_index(node, "#", 1))


def node_id(node: ColumnLike) -> Column:
    """Extract the ID from a ``type#id`` graph node, or the full string if it has no type. The ID may contain ``#``."""
    node = as_column(node)
    separator_pos = instr(node, "#")
    return when(separator_pos > 1, substr(node, separator_pos + 1)).otherwise(node)


def has_node_type(node: ColumnLike, type_name: str) -> Column:
    """Return whether a graph node has the given type prefix (case-sensitive)."""
    return as_column(node).startswith(f"{type_name}#")
