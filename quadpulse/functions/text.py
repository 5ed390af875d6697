"""Text formatting for dashboard labels and printed report cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All whitespace characters; the highest is U+3000, the ideographic space.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

SHORT_ID_LENGTH = 8
ELLIPSIS = "..."

# Report cells hold up to 26 Latin-1 characters and show N/A for nulls.
CELL_WIDTH = 26
NO_VALUE = "N/A"

_DECIMAL_PATTERN = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"


def strip(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def append_short_id(text: Column, identifier: Column) -> Column:
    """Append an id prefix to disambiguate identical names, e.g. `text (1234abcd)`."""
    return F.concat(
        text, F.lit(" ("), F.substring(identifier, 1, SHORT_ID_LENGTH), F.lit(")")
    )


def truncate_text(text: Column, max_length: int, prefix_length: int) -> Column:
    """Truncate text longer than `max_length` code points to `prefix_length` plus an ellipsis."""
    truncated = F.concat(F.substring(text, 1, prefix_length), F.lit(ELLIPSIS))
    return F.when(F.length(text) > max_length, truncated).otherwise(text)


def _parse_number(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def format_number(text: Column) -> Column:
    """Format a number, e.g. 1,234,567 or 2.50. Non-numeric text is returned unchanged."""
    number = _parse_number(text)
    return F.coalesce(
        F.format_number(text.try_cast("long"), 0),
        F.when(number == F.rint(number), F.format_number(number, 0)),
        F.format_number(number, 2),
        text,
    )


def format_percent(text: Column) -> Column:
    """Format a percentage, e.g. 1250.0%. Non-numeric text is returned unchanged."""
    digits = F.replace(F.format_number(_parse_number(text), 1), F.lit(","))
    return F.coalesce(F.concat(digits, F.lit("%")), text)


def format_report_cell(text: Column) -> Column:
    """Replace nulls with N/A and non-Latin-1 characters with "?", then truncate to cell width."""
    latin1_text = F.regexp_replace(
        F.coalesce(text, F.lit(NO_VALUE)), r"[^\x00-\xFF]", "?"
    )
    return truncate_text(latin1_text, CELL_WIDTH, CELL_WIDTH - len(ELLIPSIS))
