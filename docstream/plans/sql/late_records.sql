-- Records more than ten minutes behind the latest time of lower offsets in their partition.
WITH p AS (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM feed_messages),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM p)
SELECT topic, partition, "offset", "timestamp",
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1000000.0 AS lateness_seconds
FROM m WHERE "timestamp" < prior_max - INTERVAL 10 MINUTE
