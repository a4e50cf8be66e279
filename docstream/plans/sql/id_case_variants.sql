-- Spellings of the same id (ignoring case and surrounding spaces) among stored and incoming ids.
WITH ids AS (SELECT id, bool_or(stored) AS stored FROM (
               SELECT id, true AS stored FROM family_docs
               UNION ALL
               SELECT id, false AS stored FROM family_changes WHERE id IS NOT NULL AND trim(id, ' ') <> '')
             GROUP BY id)
SELECT lower(trim(id, ' ')) AS normalized_id, list(id ORDER BY id) AS variants,
       CAST(count(*) FILTER (WHERE stored) AS BIGINT) AS stored_variants
FROM ids GROUP BY 1 HAVING count(*) > 1
