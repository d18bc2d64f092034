import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


def local_session(cores: int):
    from reviewlens.session import local_session as make

    return make(cores=cores)


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8)
    # tests run without a cluster-provided checkpoint folder: use a fresh one per run
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reviewlens-test-"))
    yield session


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def isolated_dir(tmp_path):
    """A private input folder (links to the tables of ``source``), so the job outputs it keys are fresh."""

    def make(source: str) -> str:
        target = tmp_path / "tables"
        target.mkdir(exist_ok=True)
        for entry in Path(source).iterdir():
            (target / entry.name).symlink_to(entry)
        return str(target)

    return make
