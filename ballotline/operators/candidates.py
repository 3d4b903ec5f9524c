"""Candidate seeding: rules that pick new candidates from the candidate feed.

The candidates table is topped up to a target size from a feed of person-API
responses read in arrival order.  Each feed row gets the reason it can or cannot
supply a candidate; the earliest eligible rows fill the shortfall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotline.functions.fields import birth_date, candidate_street, full_name
from ballotline.functions.payload import envelope_shape_text, first_person, people_array_text
from ballotline.schemas import CANDIDATE_COLUMNS, ENVELOPE_USED

# The candidates table is kept at this many rows.
TARGET_CANDIDATES = 3
# Candidates must be at least this old.
CANDIDATE_MIN_AGE = 22

# Feed row reasons, in the order the checks run; the first failing check wins.
REASONS = [
    "http_status",
    "unparsable",
    "no_person",
    "missing_id_or_name",
    "bad_age",
    "under_22",
    "already_candidate",
    "repeat",
    "eligible",
]


def candidate_columns(person: Column | str = "person") -> list[Column]:
    """The 15 candidate-table columns of a person, in table order."""
    p = F.col(person) if isinstance(person, str) else person
    exprs = {
        "id": p["login"]["uuid"],
        "first_name": p["name"]["first"],
        "last_name": p["name"]["last"],
        "full_name": full_name(p["name"]["first"], p["name"]["last"]),
        "date_of_birth": birth_date(p["dob"]["date"]),
        "gender": p["gender"],
        "age": p["dob"]["age"],
        "email": p["email"],
        "phone_number": p["phone"],
        "street": candidate_street(p["location"]["street"]["number"], p["location"]["street"]["name"]),
        "city": p["location"]["city"],
        "state": p["location"]["state"],
        "country": p["location"]["country"],
        "national_id": p["nat"],
        "picture_url": p["picture"]["large"],
    }
    return [exprs[c].alias(c) for c in CANDIDATE_COLUMNS]


def candidate_shortfall(candidates: DataFrame, target: int = TARGET_CANDIDATES) -> DataFrame:
    """One row, `shortfall` = max(0, target - rows); rows are counted, not distinct ids."""
    return candidates.agg(F.greatest(F.lit(0), F.lit(target) - F.count(F.lit(1))).cast("int").alias("shortfall"))


def _checks_before_repeat(feed: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Parse each feed row once and run every check except the repeat check."""
    parsed = feed.select(
        "seq",
        "status",
        F.col("body").isNull().alias("_no_body"),
        envelope_shape_text(F.col("body")).alias("_shape"),
        first_person(people_array_text(F.col("body"), ENVELOPE_USED)).alias("person"),
    )
    known = existing_ids.where(F.col("id").isNotNull()).select(F.col("id").alias("_known_id")).distinct()
    uuid = F.col("person.login.uuid")
    age = F.col("person.dob.age")
    with_known = parsed.join(known, uuid == F.col("_known_id"), "left")
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), "http_status")
        .when(
            F.col("_no_body") | F.col("_shape").isNull() | F.col("_shape._corrupt_record").isNotNull(),
            "unparsable",
        )
        .when(F.col("person").isNull(), "no_person")
        .when(uuid.isNull() | F.col("person.name.first").isNull(), "missing_id_or_name")
        .when(age.isNull(), "bad_age")
        .when(age < CANDIDATE_MIN_AGE, "under_22")
        .when(F.col("_known_id").isNotNull(), "already_candidate")
    )
    return with_known.select("seq", "person", reason.alias("_reason"))


def feed_reasons(feed: DataFrame, existing: DataFrame) -> DataFrame:
    """Every feed row with `reason`, plus the parsed first `person`.

    A uuid whose earlier feed row passed every other check is a 'repeat'.  The earliest
    passing row per uuid comes from a grouped minimum, which combines map-side, so a
    uuid repeated over a large share of the feed does not pile onto one task.
    """
    checked = _checks_before_repeat(feed, existing.select("id"))
    passing = checked.where(F.col("_reason").isNull())
    first_seq = passing.groupBy(F.col("person.login.uuid").alias("_uuid")).agg(F.min("seq").alias("_first_seq"))
    joined = checked.join(
        first_seq,
        (F.col("_reason").isNull()) & (F.col("person.login.uuid") == F.col("_uuid")),
        "left",
    )
    reason = F.coalesce(
        F.col("_reason"),
        F.when(F.col("seq") == F.col("_first_seq"), "eligible").otherwise("repeat"),
    )
    return joined.select("seq", reason.alias("reason"), "person")


def added_candidates(feed: DataFrame, existing: DataFrame, target: int = TARGET_CANDIDATES) -> DataFrame:
    """The earliest eligible feed people, as many as the table is short of `target`."""
    shortfall = candidate_shortfall(existing, target).first()["shortfall"]
    eligible = feed_reasons(feed, existing).where(F.col("reason") == "eligible")
    return eligible.orderBy("seq").limit(int(shortfall)).select(*candidate_columns("person"))


def seeded_candidates(feed: DataFrame, existing: DataFrame, target: int = TARGET_CANDIDATES) -> DataFrame:
    """The candidates table after topping up: existing rows plus the added people."""
    return existing.select(*CANDIDATE_COLUMNS).unionByName(added_candidates(feed, existing, target))
