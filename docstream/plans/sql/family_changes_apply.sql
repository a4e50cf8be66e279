-- The collection after applying the changes one at a time in (changed_at, change_id) order.
WITH c AS (SELECT DISTINCT * FROM family_changes WHERE id IS NOT NULL AND trim(id, ' ') <> ''),
m AS (SELECT *, last_value(CASE WHEN op IN ('create', 'delete') THEN op END IGNORE NULLS)
                OVER (PARTITION BY id ORDER BY changed_at, change_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
             id IN (SELECT id FROM family_docs) AS stored
      FROM c),
o AS (SELECT *, CASE WHEN prev IS NULL THEN stored ELSE prev = 'create' END AS present FROM m),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn
                     FROM o WHERE (op = 'create' AND NOT present) OR (op = 'replace' AND present))
      WHERE rn = 1),
e AS (SELECT id, op AS last_op FROM (
        SELECT id, op, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM c WHERE op IN ('create', 'delete')) WHERE rn = 1),
ids AS (SELECT id FROM family_docs UNION SELECT id FROM c)
SELECT ids.id,
       CASE WHEN w.id IS NOT NULL THEN w.lastName ELSE d.lastName END AS lastName,
       CASE WHEN w.id IS NOT NULL THEN w.district ELSE d.district END AS district,
       CASE WHEN w.id IS NOT NULL THEN w.parents ELSE d.parents END AS parents,
       CASE WHEN w.id IS NOT NULL THEN w.children ELSE d.children END AS children,
       CASE WHEN w.id IS NOT NULL THEN w.address ELSE d.address END AS address,
       CASE WHEN w.id IS NOT NULL THEN w.isRegistered ELSE d.isRegistered END AS isRegistered,
       CASE WHEN w.id IS NOT NULL THEN w.changed_at ELSE d._ts END AS _ts
FROM ids LEFT JOIN e ON ids.id = e.id LEFT JOIN w ON ids.id = w.id LEFT JOIN family_docs d ON ids.id = d.id
WHERE CASE WHEN e.id IS NOT NULL THEN e.last_op = 'create' ELSE d.id IS NOT NULL END
