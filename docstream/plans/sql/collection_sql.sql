-- The collection query for last name Sovbec.
SELECT * FROM family_docs WHERE lastName = 'Sovbec'
