"""Time helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quote timestamp spellings: date, 'T' or space, time, optional fraction,
# optional 'Z' or +hh:mm/-hh:mm offset.  No offset means UTC.
_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
_HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_instant(text: Column) -> Column:
    """Instant of a quote's timestamp text, or NULL when it does not parse."""
    spaced = F.regexp_replace(text, "T", " ")
    zoned = F.when(text.rlike(_HAS_ZONE), spaced).otherwise(F.concat(spaced, F.lit("Z")))
    return F.when(text.rlike(_INSTANT),
                  F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]XXX")))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def arrival_order(prefix: str = "") -> Column:
    """Total arrival order of a message: (arrival_ts, src_partition, src_offset)."""
    return F.struct(F.col(prefix + "arrival_ts").alias("arrival_ts"),
                    F.col(prefix + "src_partition").alias("src_partition"),
                    F.col(prefix + "src_offset").alias("src_offset"))


def day_text(day: Column) -> Column:
    """A date written as yyyy-MM-dd."""
    return F.date_format(day, "yyyy-MM-dd")
