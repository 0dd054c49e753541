"""Reading numbers and names out of raw text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. 'NaN', 'Infinity', 'n/a' and '' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Class names shown to users, by predicted class.
POSITIVE_NAME = "Should Read"
NEGATIVE_NAME = "Shouldn't Read"


# ASCII and Unicode white space at the ends of raw text.
WHITE_SPACE = " \t\n\x0b\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def trimmed(c: Column | str) -> Column:
    """Text without white space at either end."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def parse_number(c: Column | str) -> Column:
    """Text trimmed of white space and read as a double; anything that is not a decimal number is null.

    Most values are numbers as they are, and only the others are trimmed.
    """
    raw = F.col(c) if isinstance(c, str) else c
    t = trimmed(raw)
    return F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double")).when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Text trimmed of white space and read as an int; anything else (or out of int range) is null."""
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def normalized_kind(c: Column | str) -> Column:
    """A model kind trimmed and lower-cased."""
    return F.lower(trimmed(c))


def label_name(prediction: Column | str, positive: str = POSITIVE_NAME, negative: str = NEGATIVE_NAME) -> Column:
    """0 maps to the negative class name, any other number to the positive one, null stays null."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.when(p.isNull(), F.lit(None).cast("string")).when(p == 0, F.lit(negative)).otherwise(F.lit(positive))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(t) / 3600) * 3600)
