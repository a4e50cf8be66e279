-- Payload byte strings found at two or more positions, with their first position.
WITH p AS (SELECT DISTINCT topic, partition, "offset", value FROM feed_messages
           WHERE value IS NOT NULL AND octet_length(value) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY topic, partition, "offset") AS rn,
             count(*) OVER (PARTITION BY value) AS n,
             count(DISTINCT topic) OVER (PARTITION BY value) AS t FROM p)
SELECT sha256(value) AS payload_sha256, CAST(n AS BIGINT) AS positions, CAST(t AS BIGINT) AS topics,
       topic AS first_topic, partition AS first_partition, "offset" AS first_offset
FROM r WHERE rn = 1 AND n >= 2
