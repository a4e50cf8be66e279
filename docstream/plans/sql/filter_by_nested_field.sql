-- Documents with a child named Gri, and how many children have that name.
SELECT id, lastName, CAST(len(list_filter(children, lambda c: c.firstName = 'Gri')) AS INTEGER) AS matches
FROM family_docs WHERE len(list_filter(children, lambda c: c.firstName = 'Gri')) > 0
