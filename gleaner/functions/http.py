"""HTTP status predicates, URL parts and UTC time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def is_http_failure(status: Column | str) -> Column:
    """Status 400-599, the range an HTTP client raises for; NULL stays NULL."""
    s = _col(status)
    return (s >= 400) & (s <= 599)


def host_of(url: Column | str) -> Column:
    """Text between ``://`` and the next ``/``, ``?`` or the end, as written.

    NULL when the URL has no ``://``.
    """
    u = _col(url)
    return F.when(u.contains("://"), F.regexp_extract(u, r"://([^/?]*)", 1))


def status_class(status: Column | str) -> Column:
    """``none`` for no response, else the hundreds digit and ``xx`` (``4xx``)."""
    s = _col(status)
    return F.when(s.isNull(), F.lit("none")).otherwise(
        F.concat(F.floor(s / 100).cast("bigint").cast("string"), F.lit("xx"))
    )


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / MICROS_PER_HOUR) * MICROS_PER_HOUR)
