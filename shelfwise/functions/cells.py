"""Cleaners of single sheet cells.

A cell is a pair (kind, value): kind is text, number, bool, date or blank; value is
null for blank, ISO text for date, True/False for bool, the plain decimal for number
and the text as typed for text.  Every cleaner maps bad input to NULL instead of
failing, so one bad cell never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import strip_ws
from shelfwise.schema import (
    DAY_FIRST_LADDER,
    EXCEL_EPOCH_SERIAL,
    FALSE_WORDS,
    MEASURE_TYPE,
    MISSING_MARKERS,
    TRUE_WORDS,
)

_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_OTHER_THAN_NUMBER = r"[^0-9., \u00a0\u202f+-]"
# What is its own JSON text: strings without white space at the ends that need no escapes, once they
# are quoted, and numbers without spare zeros.  The ranges hold all of WHITE_SPACE.
_WS = r"[\x00-\x20\x85\xa0\u1680\u2000-\u200f\u2028-\u202f\u205f\u3000]"
_PLAIN_TEXT = rf'\A(?!{_WS})[^"\\\x00-\x1f]++(?<!{_WS})\z'
_PLAIN_NUMBER = r"\A(0|-?[1-9][0-9]{0,14})(\.[0-9]{0,8}[1-9])?\z"
_YEAR_FIRST = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME_SUFFIX = "[ H:mm[:ss]]"
# Days either side of 1970 that a timestamp in microseconds can hold.
_TIMESTAMP_DAYS = 106_000_000


def _is_blank(kind: Column, value: Column) -> Column:
    return (kind == "blank") | kind.isNull() | value.isNull()


def clean_text(kind: Column, value: Column) -> Column:
    """Text as typed; NULL for blank cells, empty text and missing markers."""
    return F.when(
        ~_is_blank(kind, value) & (value != "") & ~value.isin(MISSING_MARKERS), value
    )


def clean_flag(kind: Column, value: Column) -> Column:
    """Dead-stock flag: bool cells as given, text matched case-sensitively after trimming."""
    s = strip_ws(value)
    return (
        F.when(kind == "bool", value == "True")
        .when(_is_blank(kind, value), F.lit(None).cast("boolean"))
        .when(s.isin(TRUE_WORDS), F.lit(True))
        .when(s.isin(FALSE_WORDS), F.lit(False))
    )


def number_text(kind: Column, value: Column) -> Column:
    """What a measure cell says, as a decimal would be written if it is one.

    Text loses surrounding white space and every grouping space (U+0020, U+00A0,
    U+202F); commas become points.  Bool cells give 1 or 0."""
    # Where only number characters occur, deleting the grouping spaces leaves nothing to strip.
    stripped = F.when(value.rlike(_OTHER_THAN_NUMBER), strip_ws(value)).otherwise(value)
    return (
        F.when(kind == "number", value)
        .when(kind == "text", F.translate(stripped, ", \u00a0\u202f", "."))
        .when(kind == "bool", F.when(value == "True", "1").otherwise("0"))
    )


def decimal_of(text: Column) -> Column:
    """Exact decimal(28,10) of a signed decimal with optional exponent.

    Magnitudes of 10^18 or more do not fit and give NULL, as do NaN, infinities and
    any other text.  Rounding is half away from zero at the tenth place."""
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(MEASURE_TYPE))


def clean_number(kind: Column, value: Column) -> Column:
    """Exact decimal(28,10) of a measure cell; NULL for anything but a number (see
    number_text and decimal_of)."""
    return decimal_of(number_text(kind, value))


def clean_timestamp(kind: Column, value: Column) -> Column:
    """Period cell as a timestamp (session time zone UTC).

    Date cells pass through.  Number cells are Excel serial days, the fraction
    being the time of day rounded to the second.  Text starting yyyy-M-d is read
    year first; other text has '-' and '/' turned into '.' and takes the first
    layout of the day-first ladder that fits, with an optional time of day.
    Impossible dates and anything else give NULL."""
    serial = value.try_cast("decimal(38,10)")
    seconds = F.round((serial - F.lit(EXCEL_EPOCH_SERIAL)) * F.lit(86400), 0).cast("bigint")
    from_serial = F.when(F.abs(serial) < _TIMESTAMP_DAYS, F.timestamp_seconds(seconds))
    s = strip_ws(value)
    dotted = F.translate(s, "-/", "..")
    ladder = F.coalesce(
        *[F.try_to_timestamp(dotted, F.lit(fmt + _TIME_SUFFIX)) for fmt in DAY_FIRST_LADDER]
    )
    from_text = F.when(s.rlike(_YEAR_FIRST), s.try_cast("timestamp")).otherwise(ladder)
    return (
        F.when(kind == "date", value.try_cast("timestamp"))
        .when(kind == "number", from_serial)
        .when(kind == "text", from_text)
        .otherwise(F.lit(None).cast("timestamp"))
    )


def payload_value(kind: Column, value: Column) -> Column:
    """VARIANT value of a cell inside the row payload, unparsed: text trimmed (NULL
    when blank or a missing marker), numbers as JSON numbers, bools as JSON
    booleans, dates as ISO text."""
    trimmed = strip_ws(value)
    text = F.when(~value.isin(MISSING_MARKERS) & (trimmed != ""), trimmed.cast("variant"))
    return (
        F.when(_is_blank(kind, value), F.lit(None).cast("variant"))
        .when(kind == "text", text)
        .when(kind == "number", F.try_parse_json(value))
        .when(kind == "bool", (value == "True").cast("variant"))
        .when(kind == "date", value.cast("variant"))
        .otherwise(trimmed.cast("variant"))
    )


def payload_json(kind: Column, value: Column) -> Column:
    """JSON text of payload_value.  Most cells are their own JSON text, which saves building a
    VARIANT and writing it out.  The commonest kinds come first, each with its own check only."""
    quoted = F.concat(F.lit('"'), value, F.lit('"'))
    return (
        F.when((kind == "text") & value.rlike(_PLAIN_TEXT) & ~value.isin(MISSING_MARKERS), quoted)
        .when((kind == "number") & value.rlike(_PLAIN_NUMBER), value)
        .when(kind == "blank", F.lit("null"))
        .when((kind == "date") & value.rlike(_PLAIN_TEXT), quoted)
        .otherwise(F.coalesce(F.to_json(payload_value(kind, value)), F.lit("null")))
    )
