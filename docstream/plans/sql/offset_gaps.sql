-- Offset range, distinct offsets, missing offsets and runs of missing offsets per topic partition.
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM feed_messages),
s AS (SELECT *, lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt FROM o)
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(count(*) AS BIGINT) AS positions,
       CAST(max("offset") - min("offset") + 1 - count(*) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE nxt > "offset" + 1) AS BIGINT) AS gaps
FROM s GROUP BY topic, partition
