"""The document-store sink with a folder-backed client made up for the test."""

import json
import os
import sys

from pyspark import cloudpickle
from docstream.streaming.store_sink import store_partition


class FolderStore:
    """A stand-in store for the test: one file per document, calls counted."""

    def __init__(self, root):
        self.root = root

    def _path(self, database, collection, doc_id):
        return os.path.join(self.root, database, collection, doc_id.encode().hex())

    def existing_ids(self, database, collection, ids):
        with open(os.path.join(self.root, "lookups"), "a") as f:
            f.write(f"{len(ids)}\n")
        return {i for i in ids if os.path.exists(self._path(database, collection, i))}

    def create_documents(self, database, collection, docs):
        os.makedirs(os.path.join(self.root, database, collection), exist_ok=True)
        for doc_id, doc in docs:
            path = self._path(database, collection, doc_id)
            assert not os.path.exists(path), "a document was created twice"
            with open(path, "w") as f:
                f.write(doc)


# The stand-in client is used inside tasks, so its code travels with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_store_partition_chunks(tmp_path):
    store = FolderStore(str(tmp_path))
    rows = [{"id": f"f.{i}", "doc": json.dumps({"n": i})} for i in range(7)]
    assert store_partition(iter(rows), lambda: store, "db", "c", chunk=3) == 7
    assert store_partition(iter(rows), lambda: store, "db", "c", chunk=3) == 0
    assert open(tmp_path / "lookups").read().split() == ["3", "3", "1", "3", "3", "1"]
