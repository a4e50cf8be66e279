-- Positions that occur in more than one row, with their copy count.
SELECT topic, partition, "offset", CAST(count(*) AS BIGINT) AS copies
FROM feed_messages GROUP BY topic, partition, "offset" HAVING count(*) > 1
