-- Last names in ['B', 'H') in code-point order.
SELECT id, lastName FROM family_docs WHERE lastName >= 'B' AND lastName < 'H'
