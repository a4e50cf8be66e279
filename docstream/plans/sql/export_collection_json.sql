-- Each stored family as one compact JSON object without _ts, nulls written as null.
SELECT id, CAST(to_json({'id': id, 'lastName': lastName, 'district': district, 'parents': parents,
                         'children': children, 'address': address, 'isRegistered': isRegistered}) AS VARCHAR) AS json
FROM family_docs
