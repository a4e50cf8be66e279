-- Stored documents after the last replace of each id, with a replaced flag.
WITH c AS (SELECT DISTINCT * FROM family_changes WHERE op = 'replace' AND id IS NOT NULL AND trim(id, ' ') <> ''),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn
                     FROM c) WHERE rn = 1)
SELECT d.id,
       CASE WHEN u.id IS NULL THEN d.lastName ELSE u.lastName END AS lastName,
       CASE WHEN u.id IS NULL THEN d.district ELSE u.district END AS district,
       CASE WHEN u.id IS NULL THEN d.parents ELSE u.parents END AS parents,
       CASE WHEN u.id IS NULL THEN d.children ELSE u.children END AS children,
       CASE WHEN u.id IS NULL THEN d.address ELSE u.address END AS address,
       CASE WHEN u.id IS NULL THEN d.isRegistered ELSE u.isRegistered END AS isRegistered,
       CASE WHEN u.id IS NULL THEN d._ts ELSE u.changed_at END AS _ts,
       u.id IS NOT NULL AS replaced
FROM family_docs d LEFT JOIN u ON d.id = u.id
