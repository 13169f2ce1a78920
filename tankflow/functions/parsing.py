"""Column functions that type the historian's text fields.

All of them are plain Spark SQL expressions, so they run inside whole-stage
code generation with no Python in the hot path.  Each takes the SQL text of
its input (a column name or expression) and returns a Column; the ``*_sql``
forms return the SQL text itself, for composing larger expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 UTC sample time: date, 'T', time, optional fraction, trailing 'Z'.
ISO_UTC_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"
# A decimal number with optional sign, fraction and exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Not-a-number and infinity spellings, in any letter case.
NON_FINITE_TEXT = r"(?i)^[+-]?(nan|inf|infinity)$"


def _quote(pattern: str) -> str:
    """A SQL string literal holding ``pattern`` (backslashes escaped)."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


# The white space a regular expression's ``\s`` matches: space, tab, line
# feed, vertical tab, form feed and carriage return.
WHITE_SPACE_SQL = "' \\t\\n\\u000B\\u000C\\r'"


def strip_text_sql(text: str) -> str:
    """Remove leading and trailing white space of any kind.

    A character trim, not a regular expression, so typing stays cheap.
    """
    return f"trim(BOTH {WHITE_SPACE_SQL} FROM {text})"


def sample_time_sql(text: str) -> str:
    parts = ", ".join(
        f"CAST(substring({text}, {pos}, {length}) AS INT)"
        for pos, length in [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    )
    return f"CASE WHEN {text} RLIKE {_quote(ISO_UTC_TEXT)} THEN try_make_timestamp_ntz({parts}) END"


def sample_time(text: str) -> Column:
    """ISO-8601 UTC text to a whole-second ``timestamp_ntz``.

    The fraction of a second is dropped, not rounded.  Null text, text of
    another shape and impossible dates give null.
    """
    return F.expr(sample_time_sql(text))


def decimal_sql(body: str) -> str:
    """Trimmed text as a double if it is a decimal number, infinite if no double holds it."""
    return f"CASE WHEN {body} RLIKE {_quote(DECIMAL_TEXT)} THEN try_cast({body} AS DOUBLE) END"


def finite_sql(number: str) -> str:
    return f"CASE WHEN abs({number}) < double('inf') THEN {number} END"


def no_number_sql(body: str, number: str) -> str:
    """Whether trimmed text is bad; ``number`` is its :func:`decimal_sql`."""
    return f"coalesce({body} <> '' AND {number} IS NULL AND NOT {body} RLIKE {_quote(NON_FINITE_TEXT)}, false)"


def numeric_value_sql(text: str) -> str:
    return finite_sql(f"({decimal_sql(strip_text_sql(text))})")


def numeric_value(text: str) -> Column:
    """The reading as a double when the whole trimmed text is a number.

    Null text, empty text, NaN, infinity and any other text give null, so no
    NaN ever reaches an aggregate.
    """
    return F.expr(numeric_value_sql(text))


def bad_text_sql(text: str) -> str:
    body = strip_text_sql(text)
    return no_number_sql(body, f"({decimal_sql(body)})")


def is_bad_text(text: str) -> Column:
    """True for non-empty text that is neither a number, NaN nor infinity.

    Instrument messages such as ``Over Range`` and product codes are bad text
    for a numeric signal; null and empty text are not.
    """
    return F.expr(bad_text_sql(text))


def whole_json_sql(text: str) -> str:
    """The text as a variant if all of it is one JSON value, otherwise null.

    Spark's parser stops behind the first value and ignores what follows.  So the
    text is parsed as the first of two array elements; the second, a hash of the
    text, is only found in its place if nothing but one value stands before it.
    """
    pair = f"try_parse_json('[' || {text} || ',' || xxhash64({text}) || ']')"
    return f"CASE WHEN try_variant_get({pair}, '$[1]', 'bigint') = xxhash64({text}) THEN variant_get({pair}, '$[0]', 'variant') END"


def split_pump_list(text: str) -> Column:
    """Split an extra-pump list on comma-plus-space; null means no list."""
    return F.expr(f"split({text}, ', ', -1)")


def strip_text(text: str) -> Column:
    return F.expr(strip_text_sql(text))


def ntz_sql(instant) -> str:
    """A wall-clock ``timestamp_ntz`` literal, independent of any time zone."""
    return f"TIMESTAMP_NTZ '{instant.strftime('%Y-%m-%d %H:%M:%S')}'"


def ntz_literal(instant) -> Column:
    return F.expr(ntz_sql(instant))
