"""Column expressions that turn one text log line into typed flow fields.

A line is split on commas and empty fields are skipped, so positions count
only the non-empty tokens.  Token 0 is the source, token 1 the destination,
token 6 the byte count, and the flow time is token 8 when a line has 12
tokens or token 7 when it has 11 (UDP and ICMP lines leave the flags empty).

Every expression here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validity statuses of a log line, in the order they are tested; the first
# matching one wins.
EMPTY = "empty"
TOO_SHORT = "too_short"
BAD_BYTES = "bad_bytes"
BAD_WIDTH = "bad_width"
BAD_TIME = "bad_time"
OK = "ok"
STATUSES = (EMPTY, TOO_SHORT, BAD_BYTES, BAD_WIDTH, BAD_TIME, OK)

# Statuses whose lines still carry a usable (src, dst, bytes) edge: the pair
# jobs ignore time and only need eight tokens with integer bytes.
PAIR_USABLE = (BAD_WIDTH, BAD_TIME, OK)

# Accepted flow times, in Unix seconds: the years 1900 through 9999.
MIN_EPOCH_S = -2208988800
MAX_EPOCH_S = 253402214399

SECONDS_PER_DAY = 86400

# An ASCII integer: optional sign, then digits only.
_INTEGER = r"^[+-]?[0-9]+\z"
# A plain or scientific decimal number such as 1765324800.125, .5 or 1.76532480025E9
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def line_fields(line: Column) -> Column:
    """Comma-separated fields of a line, empty ones included, after one trailing CR is dropped."""
    without_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.split(without_cr, ",", -1)


def line_tokens(line: Column) -> Column:
    """The fields of a line that are not empty."""
    return F.array_remove(line_fields(line), "")


def integer_token(token: Column) -> Column:
    """The token as BIGINT when it is an ASCII integer within 64 bits, else NULL."""
    return F.when(token.rlike(_INTEGER), token.try_cast("bigint"))


def truncated_seconds(token: Column) -> Column:
    """A plain or scientific number truncated toward zero, as BIGINT; NULL otherwise.

    Numbers are truncated on their text, so that any number of digits is exact:
    a plain one keeps the part before its point, and an exponent first moves the
    point.  NaN, infinities, padded text and values beyond 64 bits give NULL.
    """
    whole = F.substring_index(token, ".", 1)
    plain = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))
    exponent = token.contains("e") | token.contains("E")
    return F.when(token.rlike(_NUMBER), F.when(exponent, _truncated_scientific(token)).otherwise(plain))


def _truncated_scientific(token: Column) -> Column:
    digits = F.regexp_replace(token, r"[eE].*|[^0-9]", "")
    significant = F.ltrim(digits, F.lit("0"))
    before_point = F.length(F.regexp_extract(token, r"^[+-]?([0-9]*)", 1)) - F.length(digits) + F.length(significant)
    point = before_point + F.regexp_extract(token, r"[eE](.*)\z", 1).try_cast("bigint")
    moved = F.rpad(significant, F.least(point, F.lit(20)).cast("int"), F.lit("0"))  # 20 digits are beyond 64 bits
    signed = F.concat(F.when(token.startswith("-"), "-").otherwise(""), moved)
    return F.when((significant == "") | (point <= 0), F.lit(0).cast("bigint")).otherwise(signed.try_cast("bigint"))


def unix_day(epoch_s: Column) -> Column:
    """UTC calendar date of an instant given in whole Unix seconds.

    Integer arithmetic only, so the result never depends on the session time zone.
    """
    days = F.floor(epoch_s / F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def day_in_zone(epoch_s: Column, zone: str) -> Column:
    """Calendar date, in the named time zone, of an instant in Unix seconds.

    The instant is built as a zone-less timestamp and shifted from UTC to the
    zone explicitly, so the session time zone plays no part.
    """
    utc_wall = F.timestamp_add("SECOND", epoch_s, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall))


def day_label(day: Column) -> Column:
    """A date as dd/MM/yyyy, the layout of the daily report."""
    return F.concat_ws(
        "/",
        F.lpad(F.dayofmonth(day).cast("string"), 2, "0"),
        F.lpad(F.month(day).cast("string"), 2, "0"),
        F.lpad(F.year(day).cast("string"), 4, "0"),
    )


def week_year(day: Column) -> Column:
    """Year of the Saturday that ends the day's Sunday-to-Saturday week.

    This is the week-based year of US calendar rules: the last days of December
    that share a week with 1 January belong to the next year.
    """
    return F.year(F.date_add(day, F.lit(7) - F.dayofweek(day)))


def legacy_day_label(day: Column) -> Column:
    """The old report's dd/MM/<week-year> label; distinct days can share it."""
    return F.concat_ws(
        "/",
        F.lpad(F.dayofmonth(day).cast("string"), 2, "0"),
        F.lpad(F.month(day).cast("string"), 2, "0"),
        F.lpad(week_year(day).cast("string"), 4, "0"),
    )


def wrap_int32(value: Column) -> Column:
    """A BIGINT wrapped into the signed 32-bit range, as Java int arithmetic does."""
    return F.pmod(value + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)
