import tempfile

import pytest

from docstream.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        **{"spark.sql.shuffle.partitions": "4",
           "spark.checkpoint.dir": tempfile.mkdtemp(prefix="docstream-tests-")})
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()
