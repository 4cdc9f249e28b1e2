import multiprocessing
import os
from functools import partial
from pathlib import Path

import pytest

from tallylake.operators.joins import BROADCAST_BYTES_SETTING, SALT_BUCKET_ROWS_SETTING
from tallylake.operators.sequences import SLICE_ROWS_SETTING
from tallylake.sources.extracts import Extracts
from tallylake.sources.files import BATCH_BYTES_SETTING
from tallylake.storage.lake import Lake
from tests.support.awkward import write_edge_case_extracts
from tests.support.rows import write_extracts
from tests.support.sessions import run_queries, start_session, with_settings

pytest.register_assert_rewrite("tests.support.compare")

# Force large-scale code paths on tiny tables: sliced sequences, salted shuffle joins, one batch per file.
LARGE_SCALE_SETTINGS = {
    SLICE_ROWS_SETTING: 3,
    BROADCAST_BYTES_SETTING: 0,
    SALT_BUCKET_ROWS_SETTING: 2,
    BATCH_BYTES_SETTING: 1,
}


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture
def configured(spark):
    """Return a factory that creates an isolated Spark session with the given settings."""
    return partial(with_settings, spark)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def bank(spark, tmp_path):
    """Return a reader over empty extracts that a test can add files to."""
    return Extracts(spark, write_extracts(tmp_path / "bank"))


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_extracts(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the realistic and edge-case extract directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", autouse=True)
def outcome_of(request):
    """Run the queries for selected tests that use `result` in a subprocess, concurrently with other tests."""
    items = [item for item in request.session.items if "result" in item.fixturenames]
    if not items:
        yield None
        return

    def build_query_case(name, extracts):
        return (
            name,
            request.getfixturevalue(extracts),
            LARGE_SCALE_SETTINGS if extracts == "awkward_dir" else {},
        )

    with multiprocessing.get_context("spawn").Pool(1) as pool:
        async_result = pool.apply_async(
            run_queries, [[build_query_case(**item.callspec.params) for item in items]]
        )
        yield lambda item: async_result.get(timeout=3600)[items.index(item)]


@pytest.fixture
def result(request, outcome_of, name, extracts):
    """Return the result of query `name` on the directory provided by the fixture named in `extracts`."""
    outcome = outcome_of(request.node)
    if isinstance(outcome, str):
        pytest.fail(f"{name} failed on {extracts}:\n{outcome}", pytrace=False)
    return outcome
