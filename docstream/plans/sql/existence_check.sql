-- Whether each distinct non-null change id is stored.
SELECT c.id, bool_or(d.id IS NOT NULL) AS "exists"
FROM (SELECT DISTINCT id FROM family_changes WHERE id IS NOT NULL) c
LEFT JOIN family_docs d ON c.id = d.id GROUP BY c.id
