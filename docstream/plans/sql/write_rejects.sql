-- Distinct changes whose id is null, empty or only spaces.
SELECT DISTINCT change_id, op, id, 'invalid_id' AS reason FROM family_changes
WHERE id IS NULL OR trim(id, ' ') = ''
