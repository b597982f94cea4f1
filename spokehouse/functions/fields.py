"""Rules for validating raw feed fields and parsing them into typed values.

The expressions are deliberately small. Spark's codegen compiles the expressions for all fields into
one method, and the JVM does not JIT-compile methods larger than 8,000 bytes, which makes a load
several times slower.
"""

from pyspark.sql import Column
from pyspark.sql.functions import length, substring_index, trim, when

from spokehouse.schemas import DATE, BOOLEAN, INT, MONEY, TEXT, Field

# Required format for each type. Spark's casts alone would also accept '1991' as a date, '1e3' as an
# amount and values padded with tabs.
_TYPE_PATTERNS = {
    DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    BOOLEAN: r"(?i:true|t|yes|y|1|false|f|no|n|0)",
    INT: r"[+-]?[0-9]+(\.0+)?",
    MONEY: r"[+-]?[0-9]+(\.[0-9]+)?",
}

ERROR_CODES = {
    TEXT: "too_long",
    DATE: "bad_date",
    BOOLEAN: "bad_boolean",
    INT: "bad_number",
    MONEY: "bad_number",
}


def trim_to_null(raw: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    trimmed = trim(raw)
    return when(trimmed != "", trimmed)


def matches(text: Column, pattern: str) -> Column:
    """Check that the entire text matches. Unlike ``^...$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_field(raw: Column, field: Field) -> Column:
    """Parse a valid raw field into its declared type; null if it is blank."""
    if field.type == TEXT:
        return trim_to_null(raw)
    trimmed = trim(raw)
    cast_input = substring_index(trimmed, ".", 1) if field.type == INT else trimmed
    return when(
        matches(trimmed, _TYPE_PATTERNS[field.type]), cast_input.try_cast(field.type)
    )


def is_faulty(raw: Column, parsed: Column, field: Field) -> Column:
    """Return true if ``raw`` is too long or failed to parse into ``parsed``; else false or null."""
    if field.type == TEXT:
        return length(trim(raw)) > field.max_length
    return parsed.isNull() & (trim(raw) != "")
