-- Stored documents plus the first create of each id that is not stored.
WITH c AS (SELECT DISTINCT * FROM family_changes WHERE op = 'create' AND id IS NOT NULL AND trim(id, ' ') <> ''),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at, change_id) AS rn FROM c)
      WHERE rn = 1 AND id NOT IN (SELECT id FROM family_docs))
SELECT id, lastName, district, parents, children, address, isRegistered, _ts, 'stored' AS source FROM family_docs
UNION ALL
SELECT id, lastName, district, parents, children, address, isRegistered, changed_at AS _ts, 'inserted' AS source FROM f
