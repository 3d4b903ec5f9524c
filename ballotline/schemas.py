"""Schemas of the message records, the person envelope and the three election tables.

Every schema is declared, never inferred: the topic delivers schema-less JSON, so the
shape below is what the parser reads against (schema-on-read), while the
tables are written with a fixed column order (schema-on-write).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()
I = IntegerType()

# A record as a message-topic source delivers it (the Kafka source's columns).
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

# One person of the person API, every leaf nullable.  Integer leaves: street number,
# postcode, dob.age and registered.age; all other leaves are text.
PERSON = _struct(
    ("gender", S),
    ("name", _struct(("title", S), ("first", S), ("last", S))),
    (
        "location",
        _struct(
            ("street", _struct(("number", I), ("name", S))),
            ("city", S),
            ("state", S),
            ("country", S),
            ("postcode", I),
            ("coordinates", _struct(("latitude", S), ("longitude", S))),
            ("timezone", _struct(("offset", S), ("description", S))),
        ),
    ),
    ("email", S),
    (
        "login",
        _struct(
            ("uuid", S),
            ("username", S),
            ("password", S),
            ("salt", S),
            ("md5", S),
            ("sha1", S),
            ("sha256", S),
        ),
    ),
    ("dob", _struct(("date", S), ("age", I))),
    ("registered", _struct(("date", S), ("age", I))),
    ("phone", S),
    ("cell", S),
    ("id", _struct(("name", S), ("value", S))),
    ("picture", _struct(("large", S), ("medium", S), ("thumbnail", S))),
    ("nat", S),
)

INFO = _struct(("seed", S), ("results", I), ("page", I), ("version", S))

# The full envelope: {"results": [person, ...], "info": {...}}.
ENVELOPE = _struct(("results", ArrayType(PERSON)), ("info", INFO))

# What people are parsed against: the envelope without `info`, which is never used.
# Leaving it out also keeps a record cut off inside `info` from being half-read: the
# parser then fails while skipping it and the record yields nobody, as any other
# truncated record does.
ENVELOPE_PEOPLE = _struct(("results", ArrayType(PERSON)))

# Only the leaves the voters and candidates tables use.  Parsing against this pruned
# shape gives the same values for those leaves (a bad leaf never spoils its siblings)
# while skipping the work of building the unused ones.
PERSON_USED = _struct(
    ("gender", S),
    ("name", _struct(("first", S), ("last", S))),
    (
        "location",
        _struct(
            ("street", _struct(("number", I), ("name", S))),
            ("city", S),
            ("state", S),
            ("country", S),
        ),
    ),
    ("email", S),
    ("login", _struct(("uuid", S))),
    ("dob", _struct(("date", S), ("age", I))),
    ("phone", S),
    ("picture", _struct(("large", S))),
    ("nat", S),
)
ENVELOPE_USED = _struct(("results", ArrayType(PERSON_USED)))

# The full envelope with `info` as text.  The parser then reads `info` to its end or not at
# all, so a record cut off inside it is not half read.
ENVELOPE_INFO_TEXT = _struct(("results", ArrayType(PERSON)), ("info", S), ("_corrupt_record", S))

# Envelope read with `results` kept as raw JSON text, so the shape of a record that
# yields nobody can be told apart (missing, null, object, empty array, broken text).
ENVELOPE_SHAPE = _struct(("results", S), ("_corrupt_record", S))

# The voters table, in table order.
VOTER_COLUMNS = [
    "id",
    "first_name",
    "last_name",
    "full_name",
    "date_of_birth",
    "gender",
    "age",
    "email",
    "phone_number",
    "street",
    "city",
    "state",
    "country",
    "national_id",
]
VOTERS_SCHEMA = StructType(
    [StructField(c, IntegerType() if c == "age" else StringType(), True) for c in VOTER_COLUMNS]
)

# The candidates table: the voter columns, then the picture.
CANDIDATE_COLUMNS = VOTER_COLUMNS + ["picture_url"]
CANDIDATES_SCHEMA = StructType(list(VOTERS_SCHEMA.fields) + [StructField("picture_url", S, True)])

# The votes table.
VOTE_COLUMNS = ["voter_id", "candidate_id", "voting_time"]
VOTES_SCHEMA = StructType(
    [
        StructField("voter_id", S, True),
        StructField("candidate_id", S, True),
        StructField("voting_time", TimestampType(), True),
    ]
)

# Columns the tables declare NOT NULL.
REQUIRED_PERSON_COLUMNS = ["id", "first_name", "last_name"]

# Sort keys of the stored tables.
VOTERS_KEY = ["id"]
CANDIDATES_KEY = ["id"]
VOTES_KEY = ["voter_id", "candidate_id"]

# Columns added to stored tables so each micro-batch can be rewritten on its own.
RUN_COLUMN = "run"
BATCH_COLUMN = "batch_id"

# Integer leaves of a person, as dotted paths.
INTEGER_LEAVES = ["dob.age", "registered.age", "location.street.number", "location.postcode"]

# Login leaves that are parsed but never stored.
SECRET_LOGIN_LEAVES = ["password", "salt", "md5", "sha1", "sha256"]
