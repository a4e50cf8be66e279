-- Key and value text per distinct position.
SELECT DISTINCT topic, partition, "offset", decode(key) AS key_text, decode(value) AS value_text, "timestamp"
FROM feed_messages
