"""Data-quality and topic-health reports over the raw records and the candidate feed.

The stream job drops whatever does not parse; these reports keep account of it:
records that yield nobody, integer leaves that arrive mistyped, repeated values,
missing offsets and late timestamps, and people whose stated age or identity does
not hold together.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ballotline.functions.fields import real_birth_date, utc_day, utc_hour, whole_years
from ballotline.functions.payload import decode_payload, envelope_shape, leaf_token, parse_envelope, people_array
from ballotline.operators.candidates import feed_reasons
from ballotline.operators.people import explode_people, flatten_voters, voter_columns, eligible_voters
from ballotline.schemas import ENVELOPE_PEOPLE, ENVELOPE_USED, INTEGER_LEAVES
from ballotline.session import new_work_dir, tables

# Records are grouped into blocks of this many offsets when a running value is needed
# along a partition, so the scan is spread over (partition, block) tasks.
OFFSET_BLOCK = 1 << 16


def reason_for_nobody(value: Column, text: Column, shape: Column) -> Column:
    """Why a record yields no person, from its value, the value's text and the text's shape."""
    results = shape["results"]
    # Written out, an empty array and the text "[]" look alike.
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), "$.results", "variant"))
    return (
        F.when(value.isNull(), "null_value")
        .when(shape.isNull() | shape["_corrupt_record"].isNotNull(), "not_an_object")
        .when(results.isNull() | ~results.startswith("["), "no_results")
        .when((results == "[]") & ~F.coalesce(kind == "STRING", F.lit(False)), "empty_results")
        .otherwise("no_results")
    )


def reasons_for_nobody(records: DataFrame) -> DataFrame:
    """Why each of these records yields no person: partition, offset, timestamp, reason, text.

    Only records already known to yield nobody are given here, so the second, shape
    parse runs on them alone.
    """
    shaped = records.select(
        "partition", "offset", "timestamp", "value", decode_payload("value").alias("text"), envelope_shape("value").alias("_shape")
    )
    reason = reason_for_nobody(F.col("value"), F.col("text"), F.col("_shape"))
    return shaped.select("partition", "offset", "timestamp", reason.alias("reason"), "text")


def yields_nobody() -> Column:
    """Whether a record yields no person; one expression, so the people parse is evaluated once per record."""
    return F.coalesce(F.size(people_array("value", ENVELOPE_USED)), F.lit(0)) <= 0


def quarantine_reasons(messages: DataFrame) -> DataFrame:
    """Every record that yields no person, with why: partition, offset, timestamp, reason, text."""
    return reasons_for_nobody(messages.where(yields_nobody()))


QUARANTINE_REASONS = ["null_value", "not_an_object", "no_results", "empty_results"]


def hourly_quarantine_rate(messages: DataFrame) -> DataFrame:
    """Per record hour: records, records yielding nobody, their share, and counts per reason."""
    # Inside the lambda the shape is parsed once, and only for records that yield nobody.
    reason = F.transform(F.array(envelope_shape("value")), lambda shape: reason_for_nobody(F.col("value"), decode_payload("value"), shape))[0]
    classified = messages.select(utc_hour(F.col("timestamp")).alias("hour"), F.when(yields_nobody(), reason).alias("reason"))
    per = classified.groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("reason").alias("quarantined"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in QUARANTINE_REASONS],
    )
    return per.select(
        "hour", "records", "quarantined", (F.col("quarantined") / F.col("records")).alias("quarantine_share"), *QUARANTINE_REASONS
    )


def eligibility_classes(messages: DataFrame) -> DataFrame:
    """People per eligibility class: age_null, under_18, exactly_18, voter."""
    people = explode_people(messages, ENVELOPE_USED, keep=[])
    age = F.col("person.dob.age")
    klass = (
        F.when(age.isNull(), "age_null").when(age < 18, "under_18").when(age == 18, "exactly_18").otherwise("voter")
    )
    return people.groupBy(klass.alias("class")).agg(
        F.count(F.lit(1)).alias("people"), F.countDistinct("person.login.uuid").alias("distinct_ids")
    )


# Integer leaves are re-read from their parents kept as JSON text.  Spark writes an
# object that is read as a string back out as compact JSON with each value's own
# JSON type (a quoted "30", a float 30.0, true), so the token after the leaf's key
# shows whether it is an integer literal.
_PARENTS = StructType(
    [
        StructField(
            "results",
            ArrayType(
                StructType(
                    [
                        StructField("dob", StringType()),
                        StructField("registered", StringType()),
                        StructField("location", StringType()),
                    ]
                )
            ),
        )
    ]
)
# Leaf: (parent column, path from it to the leaf's own object, key of the leaf).
_LEAF_PATHS = {
    "dob.age": ("dob", None, "age"),
    "registered.age": ("registered", None, "age"),
    "location.street.number": ("location", "$.street", "number"),
    "location.postcode": ("location", None, "postcode"),
}


def leaf_type_counts(messages: DataFrame) -> DataFrame:
    """Per integer leaf: persons carrying a value, those whose value is not a JSON integer, an example."""
    people = messages.select(F.explode(parse_envelope(decode_payload("value"), _PARENTS)["results"]).alias("p"))
    per_leaf = []
    for leaf in INTEGER_LEAVES:
        column, sub, key = _LEAF_PATHS[leaf]
        parent = F.col("p")[column]
        if sub is not None:
            parent = F.get_json_object(parent, sub)
        value, token = leaf_token(parent, key)
        present = value.isNotNull()
        integer = token.rlike(r"^-?[0-9]+$")
        text = F.when(token != "", token).otherwise(value)
        per_leaf.append(
            F.struct(F.lit(leaf).alias("leaf"), present.alias("present"), (present & ~integer).alias("wrong"), text.alias("text"))
        )
    leaves = people.select(F.explode(F.array(*per_leaf)).alias("l")).select("l.*")
    counts = leaves.groupBy("leaf").agg(
        F.count(F.when(F.col("present"), 1)).alias("present"),
        F.count(F.when(F.col("wrong"), 1)).alias("wrong_type"),
        F.min(F.when(F.col("wrong"), F.col("text"))).alias("example"),
    )
    all_leaves = messages.sparkSession.createDataFrame([(leaf,) for leaf in INTEGER_LEAVES], "leaf string")
    return all_leaves.join(counts, "leaf", "left").select(
        "leaf",
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        F.coalesce("wrong_type", F.lit(0)).cast("bigint").alias("wrong_type"),
        "example",
    )


def age_disagreements(messages: DataFrame) -> DataFrame:
    """People whose stated age differs from the whole years between birth date and record date."""
    people = explode_people(messages, ENVELOPE_USED, keep=["partition", "offset", "timestamp"])
    born = real_birth_date(F.col("person.dob.date"))
    checked = people.select(
        "partition",
        "offset",
        F.col("position").cast("int").alias("position"),
        F.col("person.login.uuid").alias("id"),
        F.col("person.dob.age").alias("age"),
        whole_years(born, utc_day(F.col("timestamp"))).alias("implied_age"),
    )
    return checked.where(F.col("age").isNotNull() & F.col("implied_age").isNotNull() & (F.col("age") != F.col("implied_age")))


def repeated_values(messages: DataFrame) -> DataFrame:
    """Values delivered more than once, grouped by their md5 so no payload bytes cross the shuffle."""
    keyed = messages.where(F.col("value").isNotNull()).select(
        F.md5("value").alias("value_md5"), F.struct("timestamp", "partition", "offset").alias("_rec")
    )
    per = keyed.groupBy("value_md5").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("_rec").alias("_first"),
        F.max("_rec.timestamp").alias("last_seen"),
    )
    return per.where(F.col("copies") > 1).select(
        "value_md5",
        "copies",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        F.col("_first.timestamp").alias("first_seen"),
        "last_seen",
    )


def offset_gaps(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Missing offset ranges between present offsets of each partition.

    Each offset is paired with the next one of its block of offsets, so a partition of any
    length spreads over the cluster.  Only gaps and the first and last offsets of blocks
    reach the second window, which pairs a block's last offset with the next block's first.
    """
    inside = Window.partitionBy("partition", "_block").orderBy("offset")
    present = messages.select("partition", "offset", F.floor(F.col("offset") / block).alias("_block"))
    paired = present.select("partition", "offset", F.lag("offset").over(inside).alias("_before"), F.lead("offset").over(inside).alias("_next"))
    edges = paired.where("_before is null or _next is null or _next > offset + 1")
    across = Window.partitionBy("partition").orderBy("offset", F.col("_next").asc_nulls_last())  # of repeated offsets, the block's last comes last
    gaps = edges.withColumn("_next", F.coalesce("_next", F.lead("offset").over(across))).where("_next > offset + 1")
    return gaps.select(
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("offset") - 1).alias("missing"),
    )


def late_records(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records timestamped earlier than some record of smaller offset in their partition.

    The high mark (largest earlier timestamp) is a prefix maximum.  It is computed in
    two levels: the maximum of each block of offsets, a running maximum over the
    blocks of a partition (few rows), then a running maximum inside each block.
    """
    records = messages.select("partition", "offset", "timestamp", F.floor(F.col("offset") / block).alias("_block"))
    block_max = records.groupBy("partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    before = block_max.select(
        "partition",
        "_block",
        F.max("_bmax").over(Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    inside = records.withColumn(
        "_local",
        F.max("timestamp").over(Window.partitionBy("partition", "_block").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)),
    )
    joined = inside.join(before, ["partition", "_block"], "left")
    marked = joined.withColumn("high_mark", F.greatest("_local", "_prior"))
    late = marked.where(F.col("timestamp") < F.col("high_mark"))
    return late.select(
        "partition",
        "offset",
        "timestamp",
        "high_mark",
        ((F.unix_micros("high_mark") - F.unix_micros("timestamp")) / 1e6).alias("lateness_seconds"),
    ).distinct()  # of repeated records, and only of late ones


def _people_with_ids(messages: DataFrame) -> DataFrame:
    people = explode_people(messages, ENVELOPE_USED, keep=["partition", "offset", "timestamp"])
    return people.where(F.col("person.login.uuid").isNotNull())


def repeated_person_ids(messages: DataFrame) -> DataFrame:
    """Person ids seen in more than one person, with records, versions and time span."""
    people = _people_with_ids(messages)
    # The 13 voter-table columns besides the id; nulls compare equal inside a struct.
    fields = F.struct(*voter_columns("person")[1:])
    per = people.groupBy(F.col("person.login.uuid").alias("id")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("partition", "offset").alias("records"),
        F.countDistinct(fields).alias("versions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return per.where(F.col("occurrences") > 1)


def dominant_people(messages: DataFrame) -> DataFrame:
    """Per day, the id with most persons and its share of that day's persons.

    Ties go to the smallest id: the per-day pick is the minimum of (-persons, id),
    an aggregate that combines map-side, so a day with very many ids is not ranked in
    one task.
    """
    people = _people_with_ids(messages)
    per_id = people.groupBy(utc_day(F.col("timestamp")).alias("day"), F.col("person.login.uuid").alias("id")).agg(
        F.count(F.lit(1)).alias("persons")
    )
    per_day = per_id.groupBy("day").agg(
        F.min(F.struct((-F.col("persons")).alias("neg"), F.col("id").alias("id"))).alias("_top"),
        F.sum("persons").alias("_all"),
    )
    return per_day.select(
        "day",
        F.col("_top.id").alias("id"),
        (-F.col("_top.neg")).cast("bigint").alias("persons"),
        ((-F.col("_top.neg")) / F.col("_all")).alias("share"),
    )


def identity_mismatches(messages: DataFrame) -> DataFrame:
    """Person ids arriving with more than one (first name, last name, birth date)."""
    people = _people_with_ids(messages)
    triple = F.struct(F.col("person.name.first"), F.col("person.name.last"), F.col("person.dob.date"))
    per = people.groupBy(F.col("person.login.uuid").alias("id")).agg(
        F.countDistinct(triple).alias("variants"), F.count(F.lit(1)).alias("persons")
    )
    return per.where(F.col("variants") > 1)


def nationality_counts(messages: DataFrame) -> DataFrame:
    """Voter rows and distinct voter ids per (national_id, country)."""
    voters = eligible_voters(flatten_voters(explode_people(messages, ENVELOPE_USED, keep=[])))
    return voters.groupBy("national_id", "country").agg(
        F.count(F.lit(1)).alias("voter_rows"), F.countDistinct("id").alias("distinct_ids")
    )


def registration_bands(messages: DataFrame) -> DataFrame:
    """Voter rows and median age per years since registration with the person service."""
    people = explode_people(messages, ENVELOPE_PEOPLE, keep=[])
    voters = people.select(
        F.col("person.dob.age").alias("age"), F.col("person.registered.age").alias("registered_years")
    ).where(F.col("age") > 18)
    return voters.groupBy("registered_years").agg(
        F.count(F.lit(1)).alias("voter_rows"), F.median("age").cast("double").alias("median_age")
    )


def daily_voter_growth(messages: DataFrame) -> DataFrame:
    """Per day: voter rows, first-time, returning and cumulative distinct voters."""
    voters = eligible_voters(flatten_voters(explode_people(messages, ENVELOPE_USED, keep=["timestamp"])))
    voters = voters.where(F.col("id").isNotNull())
    # One row per id and day, so the window holds at most an id's days.
    seen = voters.groupBy("id", utc_day(F.col("timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    seen = seen.withColumn("_first", F.min("day").over(Window.partitionBy("id")))
    per_day = seen.groupBy("day").agg(
        F.sum("rows").alias("voter_rows"),
        F.count(F.when(F.col("day") == F.col("_first"), 1)).alias("new_voters"),
        F.count(F.when(F.col("day") > F.col("_first"), 1)).alias("returning_voters"),
    )
    return per_day.select(
        "day",
        "voter_rows",
        "new_voters",
        "returning_voters",
        F.sum("new_voters").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("cumulative_voters"),
    )


def feed_row_reasons(feed: DataFrame, roster: DataFrame) -> DataFrame:
    return feed_reasons(feed, roster).select("seq", "reason")


def poll_health(responses: DataFrame) -> DataFrame:
    """Per hour: responses by outcome and latency percentiles (linear interpolation)."""
    status = F.col("status")
    return responses.groupBy(utc_hour(F.col("requested_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(status == 200, 1)).alias("ok"),
        F.count(F.when(status == 429, 1)).alias("throttled"),
        F.count(F.when(status.between(500, 599), 1)).alias("server_errors"),
        F.count(F.when(status.isNull(), 1)).alias("timeouts"),
        F.count(F.when((status == 200) & F.col("body").isNotNull(), 1)).alias("published"),
        F.percentile("elapsed_ms", 0.5).cast("double").alias("p50_ms"),
        F.percentile("elapsed_ms", 0.95).cast("double").alias("p95_ms"),
        F.max("elapsed_ms").alias("max_ms"),
    )


def publishable_messages(responses: DataFrame) -> DataFrame:
    """One unkeyed message per successful response with a body: the body's UTF-8 bytes, unchanged."""
    ok = responses.where((F.col("status") == 200) & F.col("body").isNotNull())
    return ok.select(F.lit(None).cast("binary").alias("key"), F.col("body").cast("binary").alias("value"))


# Jobs of (spark, folder).


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records yielding no person, written to their own quarantine table and read back."""
    path = os.path.join(new_work_dir(spark, "message_quarantine"), "quarantine")
    quarantine_reasons(tables(spark, folder).voter_messages).write.parquet(path)
    return spark.read.parquet(path)


def quarantine_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Share of records per hour that yield nobody, by reason, to watch the producer's health."""
    return hourly_quarantine_rate(tables(spark, folder).voter_messages)


def people_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every person of every record, all leaves but the login secrets, keyed by record and position."""
    from ballotline.operators.people import people_landing as landing

    return landing(tables(spark, folder).voter_messages)


def eligibility_summary(spark: SparkSession, folder: str) -> DataFrame:
    """People per eligibility class."""
    return eligibility_classes(tables(spark, folder).voter_messages)


def leaf_type_violations(spark: SparkSession, folder: str) -> DataFrame:
    """How often each integer leaf arrives with a value of the wrong JSON type."""
    return leaf_type_counts(tables(spark, folder).voter_messages)


def dob_age_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """People whose stated age disagrees with their birth date."""
    return age_disagreements(tables(spark, folder).voter_messages)


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Values delivered more than once."""
    return repeated_values(tables(spark, folder).voter_messages)


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return offset_gaps(tables(spark, folder).voter_messages)


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records timestamped before an earlier-offset record of their partition."""
    return late_records(tables(spark, folder).voter_messages)


def repeated_people(spark: SparkSession, folder: str) -> DataFrame:
    """Person ids arriving more than once."""
    return repeated_person_ids(tables(spark, folder).voter_messages)


def dominant_person_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the most frequent person id and its share."""
    return dominant_people(tables(spark, folder).voter_messages)


def identity_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Person ids with several names or birth dates."""
    return identity_mismatches(tables(spark, folder).voter_messages)


def voters_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible voters per nationality code and country."""
    return nationality_counts(tables(spark, folder).voter_messages)


def registration_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Voters per years since registration, with their median age."""
    return registration_bands(tables(spark, folder).voter_messages)


def voter_growth_daily(spark: SparkSession, folder: str) -> DataFrame:
    """New and returning voters per day."""
    return daily_voter_growth(tables(spark, folder).voter_messages)


def candidate_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Why each candidate feed row can or cannot supply a candidate."""
    t = tables(spark, folder)
    return feed_row_reasons(t.candidate_feed, t.candidate_roster)


def poll_health_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Poller health per hour."""
    return poll_health(tables(spark, folder).poll_responses)


def publish_poll_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Successful poller responses published as messages to a topic folder, read back."""
    path = os.path.join(new_work_dir(spark, "publish_poll_responses"), "topic")
    publishable_messages(tables(spark, folder).poll_responses).write.parquet(path)
    return spark.read.parquet(path)


def candidate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of all current candidates, read afresh on every call."""
    return tables(spark, folder).candidate_roster.select("id")

