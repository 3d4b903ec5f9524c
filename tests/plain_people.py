"""A plain-Python reading of the people rule, to check the Spark plans against.

A value is UTF-8 JSON; an object with a `results` array yields one person per element
(an element that is null is a person with no fields).  Leaves of the wrong JSON type
are None: integers must be JSON integers in the 32-bit range, text leaves keep numbers
as their JSON text.  Only strict JSON is read here, which matches the lenient reading
on inputs without single quotes or trailing text.
"""

from __future__ import annotations

import json

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def people(value: bytes | None) -> list[dict | None] | None:
    """The persons of a record, or None when the record yields nobody."""
    if value is None:
        return None
    text = bytes(value).decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    results = obj.get("results")
    if not isinstance(results, list):
        return None
    if any(p is not None and not isinstance(p, dict) for p in results):
        return None
    return results


def reason(value: bytes | None) -> str | None:
    """Why a record yields nobody, or None when it yields somebody."""
    if value is None:
        return "null_value"
    found = people(value)
    if found:
        return None
    text = bytes(value).decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_an_object"
    if not isinstance(obj, dict):
        return "not_an_object"
    results = obj.get("results")
    if isinstance(results, list) and not results:
        return "empty_results"
    return "no_results"


def _walk(p, path):
    node = p
    for part in path:
        if not isinstance(node, dict):
            return None
        node = node.get(part)
    return node


def text_leaf(p, *path):
    v = _walk(p, path)
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def int_leaf(p, *path):
    v = _walk(p, path)
    if isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX:
        return v
    return None


def voter_row(p) -> tuple:
    """The 14 voter-table columns of one person."""
    first, last = text_leaf(p, "name", "first"), text_leaf(p, "name", "last")
    street = text_leaf(p, "location", "street", "name")
    return (
        text_leaf(p, "login", "uuid"),
        first,
        last,
        None if first is None or last is None else f"{first} {last}",
        text_leaf(p, "dob", "date"),
        text_leaf(p, "gender"),
        int_leaf(p, "dob", "age"),
        text_leaf(p, "email"),
        text_leaf(p, "phone"),
        "" if street is None else street,
        text_leaf(p, "location", "city"),
        text_leaf(p, "location", "state"),
        text_leaf(p, "location", "country"),
        text_leaf(p, "nat"),
    )


def records(folder: str):
    """(partition, offset, timestamp, value) of every topic record."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(
        f"SELECT partition, \"offset\", timestamp, value FROM read_parquet('{folder}/voter_messages.parquet')"
    ).fetchall()


def voter_rows(folder: str) -> list[tuple]:
    rows = []
    for _, _, _, value in records(folder):
        for p in people(value) or []:
            row = voter_row(p)
            if row[6] is not None and row[6] > 18:
                rows.append(row)
    return rows
