"""Tests for the analyst-facing SQL tables: validation, query plans, reloads and registration."""

import re
import uuid

import pytest
from pyspark.sql.functions import col

from poolflow.errors import InvalidInputError, NotFoundError
from poolflow.functions.decimal_text import exact_sum
from poolflow.jobs.sql_warehouse import (
    register_warehouse,
    load_warehouse,
    get_sql_tables,
)
from poolflow.operators import features
from poolflow.sources.catalog_tables import MAX_ROWS_PER_BUCKET, compute_num_buckets
from poolflow.sources.tables import Tables, create_local_df
from tests import made_up
from tests.comparison import assert_rows_equal, assert_frames_equal
from tests.made_up import (
    address,
    make_metric_row,
    to_mixed_case,
    make_pool_row,
    tx_hash,
)

GOOD, MISTYPED, WORDY, UNKNOWN = (address(number) for number in range(4))
MAX_DECIMAL_STRING = "9" * 78
# The last five amounts are deliberately malformed.
AMOUNTS = [
    MAX_DECIMAL_STRING,
    MAX_DECIMAL_STRING,
    "-007",
    None,
    "1" + MAX_DECIMAL_STRING,
    "",
    "+1",
    "1\n",
    "١",
]
ROWS = {
    "pools": [
        make_pool_row(GOOD, token0_symbol="𝒳" * 20, token1_symbol=None),
        make_pool_row(MISTYPED, pool_type="Other", token0_symbol="x" * 21),
        make_pool_row(WORDY, token0_symbol=None, token1_symbol="x" * 21),
    ],
    "daily_metrics": [
        make_metric_row(p, d, 5) for p in (GOOD, WORDY, UNKNOWN) for d in range(9)
    ],
    "stored_swaps": [
        {
            "swap_id": n,
            "tx_hash": tx_hash(n),
            "pool_address": pool,
            "amount0": a,
            "amount1": b,
        }
        for n, (pool, a, b) in enumerate(
            [
                *((GOOD, a, "1") for a in AMOUNTS),
                (GOOD, "-4", "1.0"),
                (MISTYPED, "x", None),
            ]
        )
    ],
}
EXPECTED_TOTALS = [
    ("pools", GOOD, "loaded", 1, "500"),
    ("pools", MISTYPED, "pool_type", 1, "500"),
    ("pools", WORDY, "symbol_length", 1, "500"),
    ("daily_metrics", GOOD, "loaded", 9, "45"),
    ("daily_metrics", WORDY, "rejected_pool", 9, "45"),
    ("daily_metrics", UNKNOWN, "unknown_pool", 9, "45"),
    ("stored_swaps", GOOD, "loaded", 4, str(2 * int(MAX_DECIMAL_STRING) - 7)),
    ("stored_swaps", GOOD, "amount", 6, "-4"),
    ("stored_swaps", MISTYPED, "rejected_pool", 1, "0"),
]


def create_fresh_catalog(spark, path: str):
    """Return a new session and a catalog for the tables at `path`, with a unique database name."""
    session = spark.newSession()
    return session, get_sql_tables(session, path, f"test_{uuid.uuid4().hex}")


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("sql"), **ROWS)
    session, catalog = create_fresh_catalog(spark, f"{data_dir}/it's here")
    return data_dir, catalog, load_warehouse(Tables(session, data_dir), catalog)


def test_every_row_is_loaded_or_quarantined_unchanged(spark, loaded):
    data_dir, catalog, result = loaded
    assert_rows_equal(result.rows, EXPECTED_TOTALS)
    assert (result.report["loaded_rows"], result.report["quarantined_rows"]) == (14, 27)
    for name in ROWS:
        quarantined_df = (
            catalog["quarantine"].filter(col("table_name") == name).select(f"{name}.*")
        )
        assert_frames_equal(
            catalog[name].union(quarantined_df), Tables(spark, data_dir).read(name)
        )


def test_views_in_new_session_avoid_shuffle_and_prune_buckets(spark, loaded):
    session, catalog = create_fresh_catalog(spark, f"{loaded[0]}/it's here")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "v_training_data" in register_warehouse(catalog)

    tables = Tables(spark, loaded[0])
    view_df = session.table("v_pool_features")
    valid_pools_df = tables.pools.filter(col("pool_address") == GOOD)
    assert_frames_equal(
        view_df, features.build_feature_view(tables.daily_metrics, valid_pools_df)
    )
    assert "Window" in get_executed_plan(
        view_df
    ) and "Exchange" not in get_executed_plan(view_df)
    assert (
        session.table("v_training_data").filter("target_tx_7d_ahead = 5").count() == 2
    )

    lookup_df = session.sql(
        f"SELECT * FROM get_pool_features(' {to_mixed_case(GOOD)}')"
    )
    assert set(
        re.findall(
            r"SelectedBucketsCount: (\d+) out of 8", get_executed_plan(lookup_df)
        )
    ) == {"1"}
    assert [row.tx_count_cumulative for row in lookup_df.collect()] == [45]


def test_interrupted_load_keeps_previous_data_and_reload_is_idempotent(
    spark, loaded, stop_once_at
):
    session, catalog = create_fresh_catalog(spark, f"{loaded[0]}/it's here")
    tables = Tables(session, loaded[0])
    stop_once_at("sql_tables/versions")
    with pytest.raises(InterruptedError):
        load_warehouse(tables.replacing(pools=tables.pools.limit(0)), catalog)
    register_warehouse(catalog)
    assert catalog["daily_metrics"].count() == 9
    assert_rows_equal(load_warehouse(tables, catalog).rows, EXPECTED_TOTALS)


def test_register_does_not_overwrite_tables_not_owned_by_poolflow(spark, loaded, out):
    session, catalog = create_fresh_catalog(spark, f"{loaded[0]}/it's here")
    session.sql(f"CREATE DATABASE {catalog.database} LOCATION '{out}'")
    session.range(3).write.saveAsTable(f"{catalog.database}.pools")
    with pytest.raises(InvalidInputError, match="not poolflow's"):
        register_warehouse(catalog)
    assert catalog["pools"].count() == 3


def test_register_requires_prior_load_and_valid_database_name(spark, out):
    with pytest.raises(NotFoundError, match="load them first"):
        register_warehouse(get_sql_tables(spark, out))
    with pytest.raises(InvalidInputError):
        get_sql_tables(spark, out, "a; b")


def test_num_buckets_scales_with_row_count():
    assert [compute_num_buckets(n * MAX_ROWS_PER_BUCKET) for n in (0, 7, 9, 1000)] == [
        8,
        8,
        16,
        1024,
    ]


def test_exact_sum_handles_carry_and_borrow(spark):
    groups = [
        [10**20, -1],
        [-(10**60), 1],
        [5, -5],
        [-int(MAX_DECIMAL_STRING)] * 200,
        [10**40 - 1, 1],
        [-1],
    ]
    rows = [
        (group_id, str(value))
        for group_id, group in enumerate(groups)
        for value in group
    ]
    amounts_df = create_local_df(
        spark, [*rows, (9, None), (9, "-0")], "number int, amount string"
    )
    expected = [(group_id, str(sum(group))) for group_id, group in enumerate(groups)]
    assert_rows_equal(
        amounts_df.groupBy("number").agg(exact_sum(col("amount"))),
        [*expected, (9, "0")],
    )
