import os

import pytest

from stockpile.session import build_session


def data_dir(sf: str) -> str:
    """Folder of landed tables at scale ``sf`` (e.g. "sf0.01" or "odd")."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session(
        "local[4]",
        "stockpile-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.checkpoint.dir": checkpoint,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoint)
    yield session
    session.stop()
