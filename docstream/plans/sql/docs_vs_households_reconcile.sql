-- Stored documents against the latest household rows, field by field.
WITH d AS (SELECT DISTINCT * FROM household_rows),
h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY family_id ORDER BY updated_at DESC) AS rn FROM d)
      WHERE rn = 1),
j AS (SELECT coalesce(f.id, h.family_id) AS id, f.id IS NOT NULL AS in_docs, h.family_id IS NOT NULL AS in_hh,
             concat_ws(',',
               CASE WHEN f.lastName IS DISTINCT FROM h.last_name THEN 'lastName' END,
               CASE WHEN f.district IS DISTINCT FROM h.district THEN 'district' END,
               CASE WHEN f.address.state IS DISTINCT FROM h.state THEN 'state' END,
               CASE WHEN f.address.county IS DISTINCT FROM h.county THEN 'county' END,
               CASE WHEN f.address.city IS DISTINCT FROM h.city THEN 'city' END,
               CASE WHEN f.isRegistered IS DISTINCT FROM h.is_registered THEN 'isRegistered' END) AS diffs
      FROM family_docs f FULL JOIN h ON f.id = h.family_id)
SELECT id,
       CASE WHEN NOT in_hh THEN 'only_docs' WHEN NOT in_docs THEN 'only_households'
            WHEN diffs = '' THEN 'same' ELSE 'differs' END AS status,
       CASE WHEN in_docs AND in_hh THEN diffs END AS differing
FROM j
