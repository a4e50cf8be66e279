-- Store resource paths per point-read request.
SELECT request_id, '/dbs/' || database AS db_path,
       '/dbs/' || database || '/colls/' || collection AS coll_path,
       '/dbs/' || database || '/colls/' || collection || '/docs/' || doc_id AS doc_path
FROM doc_requests
