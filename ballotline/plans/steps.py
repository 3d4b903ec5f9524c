"""Each step of the ingest run on its own over the stored tables, to inspect its output.

The stream job composes these steps into one plan; here every step reads the topic or
the candidate feed itself, so a step's behaviour can be checked at full size.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline.functions.fields import (
    batch_timestamp,
    birth_date,
    candidate_street,
    full_name,
    hour_batch,
    hour_batch_end,
    voter_street,
)
from ballotline.functions.payload import decode_payload, first_person, integer_leaf, parse_envelope, people_array, people_array_text
from ballotline.operators.candidates import CANDIDATE_MIN_AGE, added_candidates, candidate_columns, candidate_shortfall
from ballotline.operators.people import explode_people, flatten_voters, voter_rows
from ballotline.operators.votes import assign_candidate, derive_votes
from ballotline.plans.ingest import hourly_voter_rows, run_batch_ingest
from ballotline.schemas import ENVELOPE_INFO_TEXT, ENVELOPE_PEOPLE, ENVELOPE_USED, INFO, MESSAGE_SCHEMA, VOTER_COLUMNS, VOTERS_KEY
from ballotline.session import new_work_dir, tables
from ballotline.sources.messages import file_stream
from ballotline.sources.tables import key_ordered, read_batches, stored_voters, stored_votes
from ballotline.streaming.monitors import start_append


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return tables(spark, folder).voter_messages


def _feed_people(spark: SparkSession, folder: str) -> DataFrame:
    feed = tables(spark, folder).candidate_feed.where(F.col("status") == 200)
    return feed.select("seq", first_person(people_array_text(F.col("body"), ENVELOPE_USED)).alias("person")).where(
        F.col("person").isNotNull()
    )


def decoded_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Record values as UTF-8 text, the other message columns dropped but the record key."""
    return _messages(spark, folder).select("partition", "offset", decode_payload("value").alias("value"))


def parsed_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Record values parsed against the full envelope schema; NULL for text that is not one JSON object.

    Each record is parsed once; the few leaves of `info` are then taken from its text.
    """
    parsed = _messages(spark, folder).select("partition", "offset", parse_envelope(decode_payload("value"), ENVELOPE_INFO_TEXT, "_corrupt_record").alias("_p"))
    results, text = F.col("_p.results"), F.col("_p.info")
    leaf = {"string": lambda name: F.get_json_object(text, f"$.{name}"), "int": lambda name: integer_leaf(text, name)}
    info = F.when(text.startswith("{"), F.struct(*[leaf[f.dataType.simpleString()](f.name).alias(f.name) for f in INFO]))
    misfit = F.col("_p._corrupt_record")  # set for a mistyped leaf too; a record without `info` may have lost its end
    read = F.col("_p").isNotNull() & (misfit.isNull() | text.isNotNull() | (results.isNotNull() & misfit.rlike(r"\}\s*$")))
    return parsed.select("partition", "offset", F.when(read, F.struct(results.alias("results"), info.alias("info"))).alias("envelope"))


def envelope_results(spark: SparkSession, folder: str) -> DataFrame:
    """The results array of each record, info dropped."""
    return _messages(spark, folder).select("partition", "offset", people_array("value", ENVELOPE_PEOPLE).alias("results"))


def exploded_results(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person of each record."""
    return explode_people(_messages(spark, folder), ENVELOPE_PEOPLE, keep=["partition", "offset"])


def flattened_voters(spark: SparkSession, folder: str) -> DataFrame:
    """Every person in voter-table columns, before the age rule."""
    return flatten_voters(explode_people(_messages(spark, folder), ENVELOPE_USED, keep=[]), keep=[])


def eligible_voter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The stream job's transform in batch: people older than 18 in voter-table columns."""
    return voter_rows(_messages(spark, folder), keep=[])


def full_names(spark: SparkSession, folder: str) -> DataFrame:
    """First and last name of each person and the full name made of them."""
    people = explode_people(_messages(spark, folder), ENVELOPE_USED, keep=["partition", "offset"])
    first, last = F.col("person.name.first"), F.col("person.name.last")
    return people.select("partition", "offset", "position", first.alias("first"), last.alias("last"), full_name(first, last).alias("full_name"))


def voter_streets(spark: SparkSession, folder: str) -> DataFrame:
    """Street name of each person and the voters table's street ('' when missing)."""
    people = explode_people(_messages(spark, folder), ENVELOPE_USED, keep=["partition", "offset"])
    name = F.col("person.location.street.name")
    return people.select("partition", "offset", "position", name.alias("name"), voter_street(name).alias("street"))


def first_results(spark: SparkSession, folder: str) -> DataFrame:
    """The first person of each successful candidate feed response."""
    return _feed_people(spark, folder)


def eligible_feed_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Feed people old enough to stand as candidates."""
    return _feed_people(spark, folder).where(F.col("person.dob.age") >= CANDIDATE_MIN_AGE)


def flattened_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Feed people in candidate-table columns."""
    return _feed_people(spark, folder).select("seq", *candidate_columns("person"))


def candidate_streets(spark: SparkSession, folder: str) -> DataFrame:
    """House number and street name of feed people, and the candidates table's street."""
    p = _feed_people(spark, folder)
    number, name = F.col("person.location.street.number"), F.col("person.location.street.name")
    return p.select("seq", number.alias("number"), name.alias("name"), candidate_street(number, name).alias("street"))


def birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Birth times of feed people and the date the candidates table keeps."""
    p = _feed_people(spark, folder)
    return p.select("seq", F.col("person.dob.date").alias("dob"), birth_date(F.col("person.dob.date")).alias("date_of_birth"))


def shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """How many candidates the table lacks of three."""
    return candidate_shortfall(tables(spark, folder).candidate_roster)


def top_up(spark: SparkSession, folder: str) -> DataFrame:
    """The feed people that would be added to the candidates table."""
    t = tables(spark, folder)
    return added_candidates(t.candidate_feed, t.candidate_roster)


def hourly_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each hour batch of voter rows with its one vote time, and the stream clock for comparison."""
    rows = voter_rows(_messages(spark, folder), keep=["timestamp"])
    per = rows.groupBy(hour_batch(F.col("timestamp")).alias("batch_id")).agg(F.count(F.lit(1)).alias("voter_rows"))
    return per.select("batch_id", "voter_rows", hour_batch_end(F.col("batch_id")).alias("voting_time"), batch_timestamp().alias("clock"))


def assigned_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Voter rows with their hour batch and the batch's seeded candidate."""
    t = tables(spark, folder)
    rows = hourly_voter_rows(t.voter_messages, "batch")
    return assign_candidate(rows, t.candidate_roster, F.col("batch_id")).select(*VOTER_COLUMNS, "batch_id", "candidate_id")


def derived_votes(spark: SparkSession, folder: str) -> DataFrame:
    """One vote per voter row, derived in batch (nothing written)."""
    t = tables(spark, folder)
    rows = hourly_voter_rows(t.voter_messages, "batch")
    return derive_votes(assign_candidate(rows, t.candidate_roster, F.col("batch_id")), extra=["batch_id"])


def _ingested(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    t = tables(spark, folder)
    work = new_work_dir(spark, name)
    voters, votes = os.path.join(work, "voters"), os.path.join(work, "votes")
    run_batch_ingest(t.voter_messages, t.candidate_roster, voters, votes, run=os.path.basename(work))
    return voters, votes


def voters_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Voter rows appended to the voters table, read back."""
    voters, _ = _ingested(spark, folder, "voters_sink")
    return stored_voters(spark, voters).select(*VOTER_COLUMNS)


def votes_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Votes appended to the votes table, read back."""
    _, votes = _ingested(spark, folder, "votes_sink")
    return stored_votes(spark, votes).select("voter_id", "candidate_id", "voting_time")


def key_ordered_write(spark: SparkSession, folder: str) -> DataFrame:
    """Voter rows written with rows ascending by id inside each file, read back."""
    path = os.path.join(new_work_dir(spark, "key_ordered_write"), "voters")
    key_ordered(voter_rows(_messages(spark, folder), keep=[]), VOTERS_KEY).write.parquet(path)
    return spark.read.parquet(path)


def stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """The topic read as a stream from its earliest record, landed unchanged, read back."""
    work = new_work_dir(spark, "stream_source")
    path = os.path.join(work, "records")
    source = file_stream(spark, folder, table="voter_messages")
    start_append(source, path, os.path.join(work, "checkpoint")).awaitTermination()
    return read_batches(spark, path, MESSAGE_SCHEMA)
