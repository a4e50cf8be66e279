-- Ten keys with the most distinct positions and their share of all distinct positions.
WITH p AS (SELECT DISTINCT topic, partition, "offset", key FROM feed_messages),
k AS (SELECT decode(key) AS key_text, count(*) AS records FROM p WHERE key IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY records DESC, key_text) AS INTEGER) AS rank, key_text,
       CAST(records AS BIGINT) AS records, records / (SELECT count(*) FROM p) AS share
FROM k ORDER BY records DESC, key_text LIMIT 10
