"""Scalar column rules shared by the voters, candidates and votes tables and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Birth dates as the person API writes them: ISO date and time in UTC with a fraction,
# for example 1990-03-04T23:30:00.123Z.
ISO_UTC_WITH_FRACTION = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z$"
ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
# The same, with the fraction optional.
ISO_UTC_OPTIONAL_FRACTION = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"
ISO_UTC_OPTIONAL_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]'Z'"

# Age bands of the vote reports, as (label, lowest age, highest age).
AGE_BANDS = [
    ("19-29", 19, 29),
    ("30-39", 30, 39),
    ("40-49", 40, 49),
    ("50-59", 50, 59),
    ("60-69", 60, 69),
]
AGE_BAND_OLDEST = "70+"
AGE_BAND_UNDER = "under_19"


def full_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def voter_street(name: Column) -> Column:
    """The voters table keeps the street name only, with a missing name stored as ''."""
    return F.coalesce(name, F.lit(""))


def candidate_street(number: Column, name: Column) -> Column:
    """The candidates table keeps house number, a space and street name."""
    return F.concat(number.cast("string"), F.lit(" "), name)


def birth_date(text: Column) -> Column:
    """The yyyy-MM-dd date of an ISO UTC birth time with a fraction; NULL otherwise.

    The date is taken from the text as written, with no time-zone shift, and an
    impossible date (30 February) gives NULL.
    """
    parsed = F.try_to_timestamp(text, F.lit(ISO_UTC_PATTERN))
    valid = text.rlike(ISO_UTC_WITH_FRACTION) & parsed.isNotNull()
    return F.when(valid, F.substring(text, 1, 10))


def real_birth_date(text: Column) -> Column:
    """The DATE of an ISO UTC birth time whose fraction is optional; NULL if not a real date."""
    parsed = F.try_to_timestamp(text, F.lit(ISO_UTC_OPTIONAL_PATTERN))
    return F.when(text.rlike(ISO_UTC_OPTIONAL_FRACTION) & parsed.isNotNull(), F.to_date(F.substring(text, 1, 10)))


def whole_years(start: Column, end: Column) -> Column:
    """Completed years from one DATE to another (a birthday counts on its day)."""
    before_birthday = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return (F.year(end) - F.year(start) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def batch_timestamp(clock: Column | None = None) -> Column:
    """One vote time for a whole batch, cut to whole seconds."""
    return F.date_trunc("second", clock if clock is not None else F.current_timestamp())


def assignment_hash(key: Column, seed: int = 42) -> Column:
    """A reproducible non-negative integer per key: the first 8 hex digits of md5('seed:key')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hour_batch(ts: Column) -> Column:
    """Whole hours from 1970-01-01 00:00 UTC to a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("bigint")


def hour_batch_end(batch: Column) -> Column:
    """The start of the hour after an hour batch."""
    return F.timestamp_seconds((batch + 1) * 3600)


def age_band(age: Column) -> Column:
    """Ten-year age band of a voter."""
    expr = F.when(age.isNull(), F.lit(None).cast("string")).when(age <= 18, AGE_BAND_UNDER)
    for label, low, high in AGE_BANDS:
        expr = expr.when(age.between(low, high), label)
    return expr.otherwise(AGE_BAND_OLDEST)


def normalised_gender(gender: Column) -> Column:
    """Gender compared without case or surrounding spaces."""
    return F.lower(F.trim(gender))


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def utc_hour(ts: Column) -> Column:
    return F.date_trunc("hour", ts)
