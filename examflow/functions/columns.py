"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay in
whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Trim ordinary and no-break spaces at both ends."""
    return F.regexp_replace(col(c), f"^[ {NBSP}]+|[ {NBSP}]+$", "")


def chars(c, start: int, length: int) -> Column:
    """Characters start..start+length-1 (1-based), counted as characters, not bytes."""
    return F.substring(col(c), start, length)


def digits_or_null(c, start: int, length: int) -> Column:
    """The slice when it is exactly `length` ASCII digits, else null."""
    s = chars(c, start, length)
    return F.when(s.rlike(f"^[0-9]{{{length}}}$"), s)


def pad_left_keep_long(c, width: int, fill: str = "0") -> Column:
    """Left-pad to `width`; longer values stay whole (plain lpad would cut them)."""
    c = col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, fill))


def canonical_number(c) -> Column:
    """'3.50' -> '3.5', '4.0' -> '4', '9.00' -> '9'; text without a fraction ('10') is unchanged."""
    c = col(c)
    stripped = F.regexp_replace(F.regexp_replace(c, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(c.contains("."), stripped).otherwise(c)


def text_after_last(c, sep: str) -> Column:
    """Text after the last `sep` (the whole text when `sep` is absent)."""
    return F.substring_index(col(c), sep, -1)


def epoch_ms_to_ntz(c) -> Column:
    """Epoch milliseconds as a UTC wall-clock TIMESTAMP_NTZ, independent of the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", col(c), epoch)


def epoch_ms_to_text(c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch milliseconds formatted in UTC, truncated to the second; null stays null."""
    return F.date_format(epoch_ms_to_ntz(c), fmt)


def epoch_ms_to_timestamp(c) -> Column:
    """Epoch milliseconds as an instant (TIMESTAMP)."""
    return F.timestamp_millis(col(c))


def epoch_ms_to_date(c) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(col(c) / F.lit(86_400_000)).cast("int"))


def hour_start(c) -> Column:
    """Start of the UTC hour that holds an epoch-millisecond value, as an instant."""
    return F.timestamp_millis(F.floor(col(c) / F.lit(3_600_000)) * F.lit(3_600_000))


def parse_us_datetime(c) -> Column:
    """'MM/dd/yyyy hh:mm:ss AM|PM' as a zone-free TIMESTAMP_NTZ; null when the text does not fit.

    Built from the parsed fields so no time zone (and no daylight-saving gap) is involved.
    """
    c = col(c)
    pattern = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([AP]M)$"

    def part(i):
        return F.regexp_extract(c, pattern, i).cast("int")

    hour12 = part(4)
    is_pm = F.regexp_extract(c, pattern, 7) == "PM"
    hour = F.when((hour12 >= 1) & (hour12 <= 12), (hour12 % 12) + F.when(is_pm, 12).otherwise(0))
    ts = F.try_make_timestamp_ntz(part(3), part(1), part(2), hour, part(5), part(6))
    return F.when(c.rlike(pattern), ts)


def parse_iso_datetime(c) -> Column:
    """'yyyy-MM-dd HH:mm:ss' as a zone-free TIMESTAMP_NTZ; null when the text does not fit."""
    c = col(c)
    pattern = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

    def part(i):
        return F.regexp_extract(c, pattern, i).cast("int")

    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(c.rlike(pattern), ts)


def json_valid(c) -> Column:
    """True when the text is exactly one well-formed JSON value (surrounding white space allowed).

    Spark's JSON functions stop after the first value, so the text is read inside two wrappers, as the only element
    of an array and the only member of an object: extra values or stray closing brackets break at least one of them.
    The array is parsed by the strict rules, without single quotes or NaN. Repeated member names are allowed, as
    JSON allows them. Null text is not valid.
    """
    c = col(c)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    in_array = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", strict)
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), c, F.lit("}")))
    return F.coalesce((F.size(in_array) == 1) & (F.size(in_object) == 1), F.lit(False))


def json_text(c, escape_controls: bool = False) -> Column:
    """A nested value as JSON text; optionally double-escape tabs and newlines, for targets that
    unescape once on load."""
    t = F.to_json(col(c))
    if escape_controls:
        t = F.replace(F.replace(t, F.lit("\\t"), F.lit("\\\\t")), F.lit("\\n"), F.lit("\\\\n"))
    return t
