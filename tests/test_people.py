"""Parsing, flattening and the age rule: small made-up envelopes and the full tables."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

import plain_people as ref
from ballotline.operators.people import people_landing, voter_rows
from ballotline.plans.quality import quarantine_reasons
from ballotline.schemas import MESSAGE_SCHEMA, VOTER_COLUMNS
from paths import data_dir
from oracle import norm


def person(uuid="u1", first="Ann", last="Lee", age=30, **extra):
    # A made-up person in the person API's shape.
    p = {
        "gender": "female",
        "name": {"title": "Ms", "first": first, "last": last},
        "location": {
            "street": {"number": 12, "name": "Elm Road"},
            "city": "Townsville",
            "state": "Northshire",
            "country": "Arvenia",
            "postcode": 12345,
            "coordinates": {"latitude": "1.0", "longitude": "2.0"},
            "timezone": {"offset": "+1:00", "description": "Somewhere"},
        },
        "email": "ann@example.com",
        "login": {"uuid": uuid, "username": "ann", "password": "x", "salt": "s", "md5": "m", "sha1": "h", "sha256": "k"},
        "dob": {"date": "1990-03-04T23:30:00.123Z", "age": age},
        "registered": {"date": "2010-01-01T00:00:00.000Z", "age": 15},
        "phone": "555-0100",
        "cell": "555-0101",
        "id": {"name": "SSN", "value": "1"},
        "picture": {"large": "https://example.com/a.jpg", "medium": "m", "thumbnail": "t"},
        "nat": "AV",
    }
    p.update(extra)
    return p


def envelope(*people):
    return json.dumps({"results": list(people), "info": {"seed": "s", "results": len(people), "page": 1, "version": "1.4"}})


def messages(spark, values):
    rows = [(None, None if v is None else v.encode("utf-8"), "t", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def voters(spark, values):
    return voter_rows(messages(spark, values), keep=["offset"]).orderBy("offset").collect()


def test_age_boundaries(spark):
    got = voters(spark, [envelope(person(age=17)), envelope(person(age=18)), envelope(person(age=19)), envelope(person(age=None))])
    assert [r.age for r in got] == [19]


def test_broken_records_yield_nobody(spark):
    values = [
        None,
        "",
        "   ",
        "<html><body>503</body></html>",
        envelope(person())[:40],
        envelope(person())[:-2],
        json.dumps({"error": "unavailable"}),
        json.dumps({"results": []}),
        json.dumps({"results": person()}),
        "[" + envelope(person()) + "]",
        "null",
    ]
    assert voters(spark, values) == []
    reasons = quarantine_reasons(messages(spark, values)).orderBy("offset").select("reason").collect()
    assert [r.reason for r in reasons] == [
        "null_value",
        "not_an_object",
        "not_an_object",
        "not_an_object",
        "not_an_object",
        "not_an_object",
        "no_results",
        "empty_results",
        "no_results",
        "not_an_object",
        "not_an_object",
    ]


def test_mistyped_leaves_become_null_and_spare_siblings(spark):
    bad = person(uuid="u2")
    bad["dob"] = {"date": "1990-03-04T23:30:00.123Z", "age": "30"}
    bad["location"]["postcode"] = "K1A 0B1"
    decimal = person(uuid="u3")
    decimal["dob"]["age"] = 30.0
    text = person(uuid="u4", first=12)
    rows = voter_rows(messages(spark, [envelope(bad, person(uuid="u5")), envelope(decimal), envelope(text)]), keep=[]).collect()
    assert {r.id for r in rows} == {"u5", "u4"}
    assert [r.first_name for r in rows if r.id == "u4"] == ["12"]


def test_lenient_text(spark):
    single = envelope(person(uuid="q")).replace('"', "'")
    trailing = envelope(person(uuid="t")) + " trailing junk"
    assert sorted(r.id for r in voters(spark, [single, trailing])) == ["q", "t"]


def test_flattened_columns(spark):
    no_last = person(uuid="n", last=None)
    no_street = person(uuid="s")
    no_street["location"]["street"]["name"] = None
    rows = {r.id: r for r in voters(spark, [envelope(person(), no_last, no_street), json.dumps({"results": [None]})])}
    assert list(rows["u1"].asDict()) == ["offset"] + VOTER_COLUMNS
    assert rows["u1"].full_name == "Ann Lee"
    assert rows["u1"].date_of_birth == "1990-03-04T23:30:00.123Z"
    assert rows["u1"].street == "Elm Road"
    assert rows["u1"].national_id == "AV"
    assert rows["n"].full_name is None
    assert rows["s"].street == ""


def test_repeated_person_gives_repeated_rows(spark):
    assert len(voters(spark, [envelope(person(), person()), envelope(person())])) == 3


def test_landing_drops_secrets_and_keeps_null_elements(spark):
    df = people_landing(messages(spark, [json.dumps({"results": [person(), None]})]))
    assert not [c for c in df.columns if c.startswith("login_") and c not in ("login_uuid", "login_username")]
    rows = df.orderBy("position").collect()
    assert [r.position for r in rows] == [0, 1]
    assert rows[1].name_first is None


def test_single_parse_in_plan(spark):
    df = voter_rows(messages(spark, [envelope(person())]), keep=[])
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_voter_rows_match_plain_python(spark, folder):
    from ballotline.session import tables

    path = data_dir(folder)
    got = Counter(tuple(norm(x) for x in r) for r in voter_rows(tables(spark, path).voter_messages, keep=[]).collect())
    want = Counter(tuple(norm(x) for x in r) for r in ref.voter_rows(path))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_plain_python(spark, folder):
    from ballotline.session import tables

    path = data_dir(folder)
    got = {(r.partition, r.offset): r.reason for r in quarantine_reasons(tables(spark, path).voter_messages).collect()}
    want = {}
    for part, off, _, value in ref.records(path):
        why = ref.reason(value)
        if why is not None:
            want[(part, off)] = why
    assert got == want


def test_landing_row_count_matches_plain_python(spark):
    from ballotline.session import tables

    path = data_dir("odd")
    n = people_landing(tables(spark, path).voter_messages).count()
    assert n == sum(len(ref.people(v) or []) for *_, v in ref.records(path))


def test_voters_repartitioned_equal(spark):
    from ballotline.session import tables

    msgs = tables(spark, data_dir("sf0.01")).voter_messages
    a = Counter(voter_rows(msgs, keep=[]).collect())
    b = Counter(voter_rows(msgs.repartition(13, F.col("offset")), keep=[]).collect())
    assert a == b


def test_record_cut_inside_info_yields_nobody(spark):
    text = envelope(person())
    cut = text[: text.rfind('"page": ') + len('"page": ')]
    msgs = messages(spark, [cut])
    assert voter_rows(msgs, keep=[]).count() == 0
    assert people_landing(msgs).count() == 0
    assert [r.reason for r in quarantine_reasons(msgs).collect()] == ["not_an_object"]


@pytest.mark.parametrize("raw", [b"\xff\xfeabc", b"a\xe2\x82", b"a\xe2\x82b", b"\xc3\xa9ok", b"\xed\xa0\x80x", b"\xf0\x9f\x98", None])
def test_payload_decoding_replaces_bad_bytes(spark, raw):
    # Made-up byte strings with invalid or cut-off UTF-8 sequences.
    from ballotline.functions.payload import decode_payload

    got = spark.createDataFrame([(raw,)], "value binary").select(decode_payload("value").alias("t")).first().t
    assert got == (None if raw is None else raw.decode("utf-8", "replace"))
