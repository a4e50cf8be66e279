-- Outcome of every distinct change, decided against the collection just before it.
WITH c AS (SELECT DISTINCT * FROM family_changes WHERE id IS NOT NULL AND trim(id, ' ') <> ''),
m AS (SELECT *, last_value(CASE WHEN op IN ('create', 'delete') THEN op END IGNORE NULLS)
                OVER (PARTITION BY id ORDER BY changed_at, change_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
             id IN (SELECT id FROM family_docs) AS stored
      FROM c),
o AS (SELECT *, CASE WHEN prev IS NULL THEN stored ELSE prev = 'create' END AS present FROM m)
SELECT change_id, id, op,
       CASE op WHEN 'create' THEN CASE WHEN present THEN 'exists' ELSE 'created' END
               WHEN 'replace' THEN CASE WHEN present THEN 'replaced' ELSE 'not_found' END
               ELSE CASE WHEN present THEN 'deleted' ELSE 'not_found' END END AS outcome
FROM o
UNION ALL
SELECT DISTINCT change_id, id, op, 'invalid_id' AS outcome FROM family_changes
WHERE id IS NULL OR trim(id, ' ') = ''
