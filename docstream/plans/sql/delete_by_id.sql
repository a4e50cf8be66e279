-- Stored documents not named by any delete change.
SELECT * FROM family_docs d
WHERE NOT EXISTS (SELECT 1 FROM family_changes c WHERE c.op = 'delete' AND c.id = d.id)
