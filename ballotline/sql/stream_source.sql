-- The topic's records, unchanged.
SELECT key, value, topic, partition, "offset", timestamp, timestampType FROM voter_messages
