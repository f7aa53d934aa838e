import os
from itertools import count
from multiprocessing import get_context

import pyarrow.parquet as pq
import pytest

from tests.awkward import make_edge_case_tables
from tests.rows import make_arrow_table
from tests.sessions import answer_queries, build_local_session


def pytest_collection_modifyitems(items):
    """Run tests that depend on ``answers`` last, so other tests can run while the results are computed."""
    items.sort(key=lambda item: "data_set" in item.fixturenames)


@pytest.fixture(scope="session")
def spark():
    """Return a session with codegen disabled, which is faster on tiny inputs. ``answers`` covers the codegen path."""
    session = build_local_session()
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    session.conf.set("spark.sql.codegen.factoryMode", "NO_CODEGEN")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def data_folders(sample_folder, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, rows in make_edge_case_tables().items():
        pq.write_table(make_arrow_table(name, rows), edge_case_dir / f"{name}.parquet")
        pq.write_table(make_arrow_table(name, []), empty_dir / f"{name}.parquet")
    return {
        "sample": sample_folder,
        "awkward": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="session", autouse=True)
def answering_early(request):
    """Start computing ``answers`` at session start. If the sample data is missing, only tests that need it fail."""
    if "TEST_DATA_DIR" in os.environ and any(
        "data_set" in item.fixturenames for item in request.session.items
    ):
        request.getfixturevalue("answers")


@pytest.fixture(scope="session")
def answers(request, data_folders):
    """Run the selected predefined queries in a subprocess and yield an async result per dataset."""
    queries = {}
    for item in request.session.items:
        if "data_set" in item.fixturenames:
            queries.setdefault(item.callspec.params["data_set"], []).append(
                item.callspec.params["query"]
            )
    with get_context("spawn").Pool(1) as pool:
        yield {
            name: pool.apply_async(answer_queries, (queries[name], data_folders[name]))
            for name in queries
        }


@pytest.fixture
def stop_once(monkeypatch):
    """Make a method fail on its next call only, simulating a job interruption just before that call."""

    def inject_failure(target, method_name: str) -> None:
        original = getattr(target, method_name)
        call_counter = count()

        def fail_once(*args, **kwargs):
            if next(call_counter) == 0:
                raise InterruptedError("stopped by the test")
            return original(*args, **kwargs)

        monkeypatch.setattr(target, method_name, fail_once)

    return inject_failure
