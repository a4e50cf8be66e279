-- Resume offset and records left per topic partition for the group xml-ingest.
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM feed_messages),
p AS (SELECT topic, partition, min("offset") AS mn FROM o GROUP BY topic, partition),
c AS (SELECT topic, partition, committed_offset FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, partition
                                     ORDER BY committed_at DESC, committed_offset DESC) AS rn
        FROM group_offsets WHERE group_id = 'xml-ingest') WHERE rn = 1),
s AS (SELECT p.topic, p.partition, c.committed_offset IS NOT NULL AS committed,
             coalesce(c.committed_offset, p.mn) AS start_offset
      FROM p LEFT JOIN c USING (topic, partition))
SELECT s.topic, s.partition, s.committed, s.start_offset,
       CAST((SELECT count(*) FROM o WHERE o.topic = s.topic AND o.partition = s.partition
             AND o."offset" >= s.start_offset) AS BIGINT) AS remaining
FROM s
