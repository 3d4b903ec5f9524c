"""Reference SQL of the reports, for DuckDB over the same tables.

Each file states what its query returns in plain SQL; the tests run it next to the
Spark plan and compare the two results.  Queries that return the same rows share a file.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# Query: the one whose file it shares.
SHARED = {
    "candidates_sink": "candidate_seeding",
    "create_tables": "candidate_seeding",
    "derive_votes": "voting_batch_ingest",
    "idempotent_batch_replay": "voting_batch_ingest",
    "key_ordered_write": "eligible_voters",
    "publish_messages": "publish_poll_responses",
    "stream_poll_to_topic": "publish_poll_responses",
    "voters_sink": "eligible_voters",
    "voting_bootstrap": "candidate_seeding",
}


def names() -> list[str]:
    return sorted({p.stem for p in HERE.glob("*.sql")} | set(SHARED))


def load(name: str) -> str:
    return (HERE / f"{SHARED.get(name, name)}.sql").read_text()
