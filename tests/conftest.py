import os
from pathlib import Path

import pytest

from iqloom.catalogue import Catalogue
from iqloom.functions.demodulation import Receiver
from iqloom.session import build_session
from tests import awkward, learnable
from tests.support import write_folder


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a fractional-hour UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def catalogue():
    return Catalogue.standard()


@pytest.fixture(scope="session")
def receiver(catalogue):
    return Receiver(catalogue)


@pytest.fixture(scope="session")
def recorded_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_recorded_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def learnable_folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("learnable"), learnable.tables())
