"""Text normalisation for matching people by name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s.strip().lower()))


def name_key(name: Column) -> Column:
    """A name for matching: trimmed, lower-cased and Unicode NFKC-normalised.

    Spark has no Unicode normalisation built in, so names with characters beyond ASCII
    go through an Arrow-batched pandas function; the others stay in Spark.
    """
    beyond = name.rlike(r"[^\x00-\x7F]")
    plain = F.lower(F.regexp_replace(name, r"^[\s\x1C-\x1F]+|[\s\x1C-\x1F]+$", ""))
    return F.when(beyond, _name_key(F.when(beyond, name))).otherwise(plain)


def email_key(email: Column) -> Column:
    """An email address compared without case or surrounding spaces; '' links nothing."""
    key = F.lower(F.trim(email))
    return F.when(key != "", key)


def phone_key(phone: Column, min_digits: int = 7) -> Column:
    """A phone number as its digits only, when it has at least `min_digits` of them."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)
