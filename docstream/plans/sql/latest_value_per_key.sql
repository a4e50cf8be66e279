-- Highest-offset record per (topic, partition, key); a null value deletes the key.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS rn
           FROM feed_messages WHERE key IS NOT NULL)
SELECT topic, partition, decode(key) AS key_text, "offset", decode(value) AS value_text, "timestamp"
FROM r WHERE rn = 1 AND value IS NOT NULL
