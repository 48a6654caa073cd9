"""Tests for named queries on realistic, edge-case and empty tables, using reference SQL if any."""

import os
from itertools import product

import pytest

from poolflow.plans.catalog import get_named_queries
from poolflow.plans.expected_sql import load_expected_sql, list_queries_with_sql
from tests.comparison import connect_duckdb

QUERIES = get_named_queries()
CASES = [
    *product(["sample_dir", "odd_dir", "empty_dir"], QUERIES),
]


def test_every_expected_sql_has_named_query():
    assert set(list_queries_with_sql()) <= set(QUERIES)


def test_every_expected_sql_returns_rows_on_edge_case_tables(odd_dir):
    with connect_duckdb(odd_dir) as conn:
        assert [
            q
            for q in list_queries_with_sql()
            if not conn.sql(load_expected_sql(q)).fetchall()
        ] == []
