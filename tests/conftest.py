import os

import pytest

from tallyloom.operators import blocks, components, joins, quantiles
from tallyloom.operators.density import tiles
from tests.awkward_tables import make_edge_case_tables
from tests.support import start_spark, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_spark(str(tmp_path_factory.mktemp("checkpoints")))


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_pieces(monkeypatch):
    """Lower the size thresholds so that tiny inputs are partitioned into blocks and tiles like large ones."""
    monkeypatch.setattr(blocks, "MIN_BLOCK_ROWS", 2)
    monkeypatch.setattr(quantiles, "IN_MEMORY_VALUES", 0)
    monkeypatch.setattr(tiles, "MIN_TILE_SITES", 4)


@pytest.fixture
def no_broadcast(monkeypatch):
    """Make every lookup table exceed the broadcast threshold."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture
def small_graphs(monkeypatch):
    """Lower the per-task edge limit for connected components."""
    monkeypatch.setattr(components, "TASK_EDGES", 20)
