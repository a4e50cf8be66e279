-- Latest version of each household and its number of distinct versions.
WITH d AS (SELECT DISTINCT * FROM household_rows),
r AS (SELECT *, row_number() OVER (PARTITION BY family_id ORDER BY updated_at DESC) AS rn,
             count(*) OVER (PARTITION BY family_id) AS versions FROM d)
SELECT family_id, last_name, district, state, county, city, is_registered, updated_at,
       CAST(versions AS BIGINT) AS versions FROM r WHERE rn = 1
