-- Databases and collections existing after all requests; a database without collections has a null one.
WITH r AS (SELECT request_seq, action, lower(database) AS db, lower(collection) AS coll FROM catalog_requests),
s AS (SELECT *,
             last_value(CASE WHEN action IN ('ensure_database', 'drop_database') THEN action END IGNORE NULLS)
               OVER (PARTITION BY db ORDER BY request_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM r),
made AS (SELECT db, coll, max(request_seq) AS made_at FROM s
         WHERE action = 'ensure_collection' AND coalesce(prev = 'ensure_database', false) GROUP BY db, coll),
dbs AS (SELECT db, max(CASE WHEN action = 'drop_database' THEN request_seq END) AS dropped_at FROM r
        WHERE action IN ('ensure_database', 'drop_database') GROUP BY db
        HAVING arg_max(action, request_seq) = 'ensure_database'),
live AS (SELECT m.db, m.coll FROM made m JOIN dbs d ON m.db = d.db
         WHERE d.dropped_at IS NULL OR m.made_at > d.dropped_at)
SELECT db AS database, coll AS collection FROM live
UNION ALL
SELECT db AS database, NULL AS collection FROM dbs WHERE db NOT IN (SELECT db FROM live)
