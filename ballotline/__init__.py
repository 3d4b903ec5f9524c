"""Election tables from a stream of person records, on Spark.

Records of a message topic carry JSON envelopes of invented people.  The library
parses and flattens them, keeps people old enough to vote, derives one vote per voter
row for a candidate of a small, seeded candidates table, and writes voters and votes
in checkpointed micro-batches.  The same DataFrame transforms run as batch jobs, and
reports over the stored tables feed the election dashboard.
"""
