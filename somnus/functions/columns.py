"""Scalar column expressions: timestamps, quantisation, labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local wall time followed by a numeric UTC offset, like 2018-08-14T22:30:00-0400.
LOCAL_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssZ"


def parse_local_timestamp(text: Column | str) -> Column:
    """Instant of a local time string carrying its own UTC offset.

    Text with a ``T`` after the date and an offset at its end (``-0500``,
    ``-05:00`` or ``Z``) goes through Spark's built-in ISO cast, which costs
    half of a pattern parse. Text without an offset, and text that does not
    parse, gives null instead of failing the job.
    """
    c = F.col(text) if isinstance(text, str) else text
    offset = c.endswith("Z") | F.substring(c, -5, 1).isin("+", "-") | F.substring(c, -6, 1).isin("+", "-")
    return F.when((F.substring(c, 11, 1) == "T") & offset, c.try_cast("timestamp"))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """UTC year (minus 2000), month, day and hour as bytes.

    Expects the session time zone to be UTC (see ``session.use_utc``).
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return {
        "year": (F.year(c) - 2000).cast("tinyint"),
        "month": F.month(c).cast("tinyint"),
        "day": F.dayofmonth(c).cast("tinyint"),
        "hour": F.hour(c).cast("tinyint"),
    }


def quantize_angle(angle: Column | str) -> Column:
    """Arm angle truncated toward zero to a whole degree (-2.7 gives -2)."""
    c = F.col(angle) if isinstance(angle, str) else angle
    return c.try_cast("smallint")


def quantize_motion(enmo: Column | str) -> Column:
    """Motion in milli-g: enmo times 1000 in single precision, truncated.

    The factor is a float literal so the product stays single precision;
    a double product turns 0.005 into 4 instead of 5.
    """
    c = F.col(enmo) if isinstance(enmo, str) else enmo
    return (c * F.lit(1000.0).cast("float")).try_cast("int")


def normalise_event(event: Column | str) -> Column:
    """Event label trimmed and lower-cased (' Onset' becomes 'onset')."""
    c = F.col(event) if isinstance(event, str) else event
    return F.lower(F.btrim(c, F.lit(" \t\n\x0b\f\r")))


def offset_text(text: Column | str) -> Column:
    """The UTC offset part of a local time string (its last five characters)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.substring(c, -5, 5)


def series_md5_fold(series_id: Column | str, folds: int) -> Column:
    """Fold of a series: the first 8 hex digits of MD5(series_id) modulo ``folds``."""
    c = F.col(series_id) if isinstance(series_id, str) else series_id
    return F.pmod(F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("long"), F.lit(folds)).cast("int")
