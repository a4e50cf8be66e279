-- One row per pet with child and pet positions.
WITH k AS (SELECT id, i, children[i].pets AS pets
           FROM family_docs, LATERAL (SELECT unnest(range(1, len(children) + 1)) AS i))
SELECT id, CAST(i - 1 AS INTEGER) AS child_index, CAST(j - 1 AS INTEGER) AS pet_index, pets[j].givenName AS givenName
FROM k, LATERAL (SELECT unnest(range(1, len(pets) + 1)) AS j)
