-- Children of registered families per state, district and grade, with subtotals at each level.
WITH c AS (SELECT id, address.state AS state, district, unnest(children) AS child FROM family_docs WHERE isRegistered),
g AS (SELECT id, state, district, child.grade AS grade FROM c)
SELECT CASE GROUPING(state, district, grade) WHEN 0 THEN 'grade' WHEN 1 THEN 'district' WHEN 3 THEN 'state' ELSE 'all' END
           AS level,
       state, district, grade, count(*) AS children, count(DISTINCT id) AS families
FROM g GROUP BY ROLLUP (state, district, grade) HAVING count(*) > 0
