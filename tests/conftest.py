import os
import tempfile

import pytest

from stridekit.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stridekit-tests-")
    session = build_session("stridekit-tests", master="local[*]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                                  "spark.driver.extraJavaOptions":
                                      f"-Dderby.stream.error.file={scratch}/derby.log",
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
