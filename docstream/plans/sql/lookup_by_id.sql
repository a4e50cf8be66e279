-- Point reads of familydb/families by exact id.
SELECT r.request_id, r.doc_id, d.id IS NOT NULL AS found, d.lastName, d.district, d.isRegistered
FROM doc_requests r LEFT JOIN family_docs d
  ON r.doc_id = d.id AND r.database = 'familydb' AND r.collection = 'families'
