WITH asked AS (SELECT DISTINCT topic, partition, committed_at AS asked_at FROM group_offsets),
log AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM feed_messages),
starts AS (
  SELECT a.topic, a.partition, a.asked_at, min(l."offset") AS start_offset
  FROM asked a LEFT JOIN log l ON l.topic = a.topic AND l.partition = a.partition AND l.timestamp >= a.asked_at
  GROUP BY ALL)
SELECT s.topic, s.partition, s.asked_at, s.start_offset, count(DISTINCT l."offset") AS remaining
FROM starts s LEFT JOIN log l ON l.topic = s.topic AND l.partition = s.partition AND l."offset" >= s.start_offset
GROUP BY ALL
