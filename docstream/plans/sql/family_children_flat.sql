-- One row per child with its position and pet count.
SELECT id, CAST(i - 1 AS INTEGER) AS child_index, children[i].firstName AS firstName,
       children[i].gender AS gender, children[i].grade AS grade,
       CAST(coalesce(len(children[i].pets), 0) AS INTEGER) AS pet_count
FROM family_docs, LATERAL (SELECT unnest(range(1, len(children) + 1)) AS i)
