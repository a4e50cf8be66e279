-- Last-writer-wins merge of the change feed into the stored documents.
WITH c AS (SELECT DISTINCT * FROM family_changes WHERE id IS NOT NULL AND trim(id, ' ') <> ''),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn
                     FROM c) WHERE rn = 1)
SELECT d.id, d.lastName, d.district, d.parents, d.children, d.address, d.isRegistered, d._ts
FROM family_docs d WHERE d.id NOT IN (SELECT id FROM l)
UNION ALL
SELECT id, lastName, district, parents, children, address, isRegistered, changed_at AS _ts
FROM l WHERE op <> 'delete'
