"""Test each query against its reference SQL, where one exists, on sample, edge-case and empty tables."""

import importlib

import pytest

from tallyloom import queries
from tests.support import assert_matches_sql


def _get_reference_sql(query):
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


parametrize_queries = pytest.mark.parametrize(
    "query", [q for q in queries.get_queries().values() if _get_reference_sql(q)]
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), _get_reference_sql(query), sample_dir)


@parametrize_queries
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, small_pieces, query):
    assert_matches_sql(
        query(spark, awkward_dir), _get_reference_sql(query), awkward_dir
    )


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), _get_reference_sql(query), empty_dir)
