"""Check that every deterministic named query matches its reference SQL."""

from __future__ import annotations

import pkgutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module

import pytest

from lacuna import plans
from tests.compare import assert_same_rows, run_sql
from tests.support import simulate_large_data
from tests.tables import EDGE_CASE_STATEMENTS, EMPTY_TABLE_STATEMENTS, derive_tables


def discover_query_sql_pairs() -> dict:
    """Pair each query function with the SQL statement of the same name in its sibling ``_sql`` module."""
    pairs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("shared_sql"):
            queries = vars(import_module(module.name.removesuffix("_sql")))
            for name, statement in vars(import_module(module.name)).items():
                if name[0].isupper() and callable(queries.get(name.lower())):
                    pairs[name.lower()] = (queries[name.lower()], statement)
    return pairs


QUERIES = discover_query_sql_pairs()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def results(request, spark, small_tables, tmp_path_factory):
    """Yield the data directory and a future per selected query. Planning dominates, so queries run concurrently."""
    data_dir = small_tables
    if variant := {
        "awkward": EDGE_CASE_STATEMENTS,
        "empty": EMPTY_TABLE_STATEMENTS,
    }.get(request.param):
        data_dir = derive_tables(
            small_tables, variant, tmp_path_factory.mktemp(request.param)
        )
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name: str):
        return QUERIES[name][0](spark, data_dir).toArrow()

    with (
        simulate_large_data(spark) if variant is EDGE_CASE_STATEMENTS else nullcontext()
    ), ThreadPoolExecutor(6) as pool:
        yield data_dir, {
            name: pool.submit(run_query, name) for name in QUERIES if name in selected
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    assert_same_rows(futures[name].result(), run_sql(QUERIES[name][1], data_dir))
