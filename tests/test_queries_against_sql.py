"""Compare every query that has a SQL equivalent against its DuckDB result."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from textlens.cli import QUERY_MODULES, available_queries
from textlens.plans import exports, exports_sql, modelling

CASES = [
    (exports.word_cloud_job, exports_sql.WORD_CLOUD),
    (exports.feature_build_job, exports_sql.VECTOR_DIGESTS),
    *(
        (available_queries()[name.lower()], sql)
        for module in QUERY_MODULES
        if module is not modelling
        for name, sql in vars(importlib.import_module(f"{module.__name__}_sql")).items()
        if name.lower() in available_queries()
    ),
]


@pytest.fixture(scope="module")
def comparisons(spark, request, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since each is too small to saturate the machine."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def run_comparison(query, sql, board):
        assert_matches_sql(query(spark, data_dirs[board]), sql, data_dirs[board])

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        test.name: pool.submit(run_comparison, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("board", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(request, comparisons, query, sql, board):
    comparisons[request.node.name].result()
