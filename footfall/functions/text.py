"""Expressions for decoding and splitting raw text lines. They never fail on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INVALID_PERCENT_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"
_FOUR_FIELDS_PATTERN = r"^\S++ \S++ \S++ \S++\z"
# Matches a run of non-whitespace characters, or the empty field before leading whitespace.
_FIELD_PATTERN = r"^(?=\s++\S)|\S++"
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes once, leaving ``+`` and any other ``%`` unchanged.

    ``url_decode`` rejects a bare ``%`` and decodes ``+`` as a space, so both are escaped first.
    Bytes that are not valid UTF-8 become U+FFFD.
    """
    escaped = F.replace(
        F.regexp_replace(text, _INVALID_PERCENT_ESCAPE_PATTERN, "%25"),
        F.lit("+"),
        F.lit("%2B"),
    )
    return F.when(text.contains("%"), F.url_decode(escaped)).otherwise(text)


def has_invalid_percent_escape(text: Column) -> Column:
    """Return whether any ``%`` is not followed by two hex digits."""
    return text.contains("%") & text.rlike(_INVALID_PERCENT_ESCAPE_PATTERN)


def split_fields(text: Column) -> Column:
    """Split on runs of ASCII whitespace.

    Trailing whitespace is ignored, leading whitespace yields an empty first field, and a blank
    string has no fields. Well-formed log lines take a fast path that splits on single spaces.
    """
    return F.when(text.rlike(_FOUR_FIELDS_PATTERN), F.split(text, " ")).otherwise(
        F.regexp_extract_all(text, F.lit(_FIELD_PATTERN), 0)
    )


def split_tabs(text: Column) -> Column:
    """Split on tabs and drop trailing empty fields. An empty string yields one empty field."""
    trimmed = F.rtrim(text, F.lit("\t"))
    return (
        F.when(~text.endswith("\t"), F.split(text, "\t"))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, "\t"))
    )


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; return null for anything else."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))
