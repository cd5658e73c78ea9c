"""Test every query against reference SQL or invariants on generated, edge-case and empty tables."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tests import query_checks
from tests.comparing import assert_same_rows, run_sql

TOPICS = "files preparation clusters zscores density reconstruction wide evaluation streams".split()
QUERIES = {
    name: function
    for topic in TOPICS
    for name, function in vars(import_module(f"outskirts.queries.{topic}")).items()
    if inspect.isfunction(function)
    and function.__module__ == f"outskirts.queries.{topic}"
    and not name.startswith("_")
}
# Map each dataset (provided by a `<dataset>_dir` fixture) to the queries that run on it.
QUERIES_BY_DATASET = {
    "sample": list(QUERIES),
    "odd": list(QUERIES),
    "empty": list(QUERIES),
    "no_baseline": [
        *(
            "unscale_centers",
            "kmeans_warm_start",
            "saved_model_scoring",
            "group_drift_report",
        ),
        *(name for name in QUERIES if name.endswith("_alerts")),
        *(
            "stream_hourly_outlier_rates",
            "stream_kmeans_update",
            "stream_two_level_clustering",
        ),
    ],
    "no_centers": [
        *("nearest_center_assignment", "kmeans_warm_start", "resumable_zscore_job"),
        *("cluster_silhouette", "stream_kmeans_update", "stream_two_level_clustering"),
    ],
}
# A z-score near 0 comes from subtracting nearly equal numbers, so it needs an absolute tolerance.
ABSOLUTE_TOLERANCES = {"group_zscores": 1e-9}
SLOW_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def runs(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since a single small query leaves most cores idle."""

    def run_query(name: str, *args) -> tuple:
        result = QUERIES[name](*args)
        return result.toArrow(), result._jdf.queryExecution().executedPlan().toString()

    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if "runs" in item.fixturenames:
            name, case = item.callspec.params["name"], item.callspec.params["case"]
            session = request.getfixturevalue("cramped" if case == "odd" else "spark")
            data_dir = request.getfixturevalue(f"{case}_dir")
            futures[name, case] = pool.submit(run_query, name, session, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("case", "name"),
    [(c, name) for c in QUERIES_BY_DATASET for name in QUERIES_BY_DATASET[c]],
)
def test_query(request, runs, name, case):
    data_dir = request.getfixturevalue(f"{case}_dir")
    result, plan = runs[name, case].result()
    assert not [operator for operator in SLOW_PLAN_OPERATORS if operator in plan]

    sql = getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None)
    if sql is not None:
        assert_same_rows(
            result, run_sql(sql, data_dir), atol=ABSOLUTE_TOLERANCES.get(name, 1e-18)
        )
    elif case == "empty":
        assert result.num_rows == 0
    else:
        getattr(query_checks, name)(result.to_pandas(), data_dir)
