"""People out of message records: explode, flatten into voter rows, eligibility.

One function per step, each `DataFrame -> DataFrame`, so the same plan serves the
batch reports and the streaming job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballotline.functions.fields import full_name, voter_street
from ballotline.functions.payload import people_array
from ballotline.schemas import ENVELOPE_PEOPLE, ENVELOPE_USED, PERSON, SECRET_LOGIN_LEAVES, VOTER_COLUMNS

# Voters must be older than this; 18-year-olds and unknown ages are not voters.
VOTER_MIN_AGE_EXCLUSIVE = 18


def explode_people(
    messages: DataFrame,
    schema: StructType = ENVELOPE_USED,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per element of each record's `results` array.

    Columns: the record columns in `keep` (default partition, offset, timestamp),
    `position` (0-based index in results) and `person` (the element; NULL for a null
    element).  Records whose value is NULL, not a JSON object, without a results array
    or with an empty one give no row.
    """
    keep = ["partition", "offset", "timestamp"] if keep is None else keep
    return messages.select(
        *keep, F.posexplode(people_array("value", schema)).alias("position", "person")
    )


def voter_columns(person: Column | str = "person") -> list[Column]:
    """The 14 voter-table columns of a person, in table order."""
    p = F.col(person) if isinstance(person, str) else person
    exprs = {
        "id": p["login"]["uuid"],
        "first_name": p["name"]["first"],
        "last_name": p["name"]["last"],
        "full_name": full_name(p["name"]["first"], p["name"]["last"]),
        "date_of_birth": p["dob"]["date"],
        "gender": p["gender"],
        "age": p["dob"]["age"],
        "email": p["email"],
        "phone_number": p["phone"],
        "street": voter_street(p["location"]["street"]["name"]),
        "city": p["location"]["city"],
        "state": p["location"]["state"],
        "country": p["location"]["country"],
        "national_id": p["nat"],
    }
    return [exprs[c].alias(c) for c in VOTER_COLUMNS]


def flatten_voters(people: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Project exploded people into voter columns, keeping the columns in `keep` first."""
    keep = [c for c in people.columns if c not in ("person",)] if keep is None else keep
    return people.select(*keep, *voter_columns("person"))


def eligible_voters(voters: DataFrame, min_age_exclusive: int = VOTER_MIN_AGE_EXCLUSIVE) -> DataFrame:
    """Keep people older than the voting age; an unknown age is not eligible."""
    return voters.where(F.col("age") > min_age_exclusive)


def voter_rows(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Messages to eligible voter rows: decode, parse, explode, flatten, age filter.

    Columns: those named in `keep` (record columns, or `position`), then the 14 voter
    columns.  The default keeps partition, offset and timestamp.
    """
    keep = ["partition", "offset", "timestamp"] if keep is None else keep
    record_keep = [c for c in keep if c != "position"]
    people = explode_people(messages, ENVELOPE_USED, record_keep)
    return eligible_voters(flatten_voters(people, keep))


def landing_columns() -> list[Column]:
    """Every leaf of a person, named by its path joined with '_', secrets left out."""
    cols: list[Column] = []

    def walk(struct: StructType, path: list[str]) -> None:
        for field in struct.fields:
            sub = path + [field.name]
            if path == ["login"] and field.name in SECRET_LOGIN_LEAVES:
                continue
            if isinstance(field.dataType, StructType):
                walk(field.dataType, sub)
            else:
                c = F.col("person")
                for part in sub:
                    c = c[part]
                cols.append(c.alias("_".join(sub)))

    walk(PERSON, [])
    return cols


def people_landing(messages: DataFrame) -> DataFrame:
    """Every person of every record with all its leaves, no age filter, keyed by record and position."""
    people = explode_people(messages, ENVELOPE_PEOPLE, keep=["partition", "offset"])
    return people.select("partition", "offset", F.col("position").cast("int").alias("position"), *landing_columns())
