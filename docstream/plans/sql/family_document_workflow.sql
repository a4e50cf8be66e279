-- Stored families named Sovbec plus built families named Sovbec whose id was not stored.
WITH built AS (
WITH h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY family_id ORDER BY updated_at DESC) AS rn
                          FROM (SELECT DISTINCT * FROM household_rows)) WHERE rn = 1),
kids AS (SELECT * FROM member_rows WHERE role = 'child'),
p AS (SELECT pt.member_id, list({'givenName': pt.given_name} ORDER BY pt.position, pt.pet_id) AS pets
      FROM pet_rows pt JOIN kids k ON pt.member_id = k.member_id GROUP BY pt.member_id),
par AS (SELECT family_id, list({'familyName': family_name, 'firstName': first_name} ORDER BY position, member_id) AS parents
        FROM member_rows WHERE role = 'parent' GROUP BY family_id),
ch AS (SELECT k.family_id, list({'familyName': k.family_name, 'firstName': k.first_name, 'gender': k.gender,
                                 'grade': k.grade, 'pets': p.pets} ORDER BY k.position, k.member_id) AS children
       FROM kids k LEFT JOIN p ON k.member_id = p.member_id GROUP BY k.family_id)
SELECT h.family_id AS id, h.last_name AS lastName, h.district, par.parents, ch.children,
       CASE WHEN h.state IS NULL AND h.county IS NULL AND h.city IS NULL THEN NULL
            ELSE {'state': h.state, 'county': h.county, 'city': h.city} END AS address,
       h.is_registered AS isRegistered
FROM h LEFT JOIN par USING (family_id) LEFT JOIN ch USING (family_id)
)
SELECT id, lastName, district, parents, children, address, isRegistered FROM family_docs WHERE lastName = 'Sovbec'
UNION ALL
SELECT * FROM built WHERE lastName = 'Sovbec' AND id NOT IN (SELECT id FROM family_docs)
