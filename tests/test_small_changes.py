"""Test that write and space amplification stay low for small changes to a large partition."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from poolflow.sources.stored_table import StoredTable
from poolflow.sources.tables import create_local_df
from poolflow.sources.warehouse import month_partition_expr
from tests.comparison import assert_rows_equal

SCHEMA = "pool string, day date, swaps int"
KEY = ["pool", "day"]
POOLS = ["a", "b", None]


def counts(days, swaps: int = 0) -> list[tuple]:
    return [
        (pool, date(2025, 1, 1) + timedelta(day), swaps)
        for day in days
        for pool in POOLS
    ]


@pytest.fixture
def new_run(spark, tmp_path):
    """Return a factory that reopens the table as a scheduled job would. Its path needs URI escaping."""
    return lambda: StoredTable(
        spark, f"{tmp_path}/counts 100%", SCHEMA, month_partition_expr("day")
    )


def test_nightly_upserts_do_not_rewrite_rest_of_partition(spark, new_run):
    new_run().replace(create_local_df(spark, counts(range(20)), SCHEMA))
    (initial_folder,) = new_run().folders()["2025-01-01"]
    for run_day in (21, 22, 23):
        new_run().upsert(
            create_local_df(spark, counts([run_day - 1, run_day], run_day), SCHEMA), KEY
        )

    table = new_run()
    upserted_rows = [*counts([20], 21), *counts([21], 22), *counts([22, 23], 23)]
    assert_rows_equal(table.read(), counts(range(20)) + upserted_rows)
    assert initial_folder in table.folders()["2025-01-01"]
    assert table.usage()[0] - table.read().count() == 2 * len(counts(range(2)))


def test_delete_below_rewrites_only_folder_containing_cutoff(spark, new_run):
    for days in ([0, 1], [2, 3], range(4, 28)):
        new_run().append(create_local_df(spark, counts(days), SCHEMA))
    *_, latest_folder = new_run().folders()["2025-01-01"]
    assert new_run().delete_below("day", date(2025, 1, 4)) == len(counts(range(3)))
    assert_rows_equal(new_run().read(), counts(range(3, 28)))
    assert latest_folder in new_run().folders()["2025-01-01"]
    assert new_run().usage()[0] == len(counts(range(28)) + counts([3]))


def test_replace_where_keeps_rows_with_null_predicate(spark, new_run):
    new_run().replace(create_local_df(spark, counts([0]), SCHEMA))
    new_df = create_local_df(spark, counts([40])[:1], SCHEMA)
    new_run().replace_where(col("pool") == "a", new_df, ["2025-01-01"], step=2)
    assert_rows_equal(new_run().read(), counts([0])[1:] + counts([40])[:1])
    assert new_run().notes == {"step": 2}


def test_upsert_is_atomic(spark, new_run, stop_once_at):
    new_run().replace(create_local_df(spark, counts([0, 1]), SCHEMA))
    stop_once_at("versions")
    with pytest.raises(InterruptedError):
        new_run().upsert(create_local_df(spark, counts([1, 2], 9), SCHEMA), KEY)
    assert_rows_equal(new_run().read(), counts([0, 1]))


def test_random_upserts_and_deletes_match_dict_model(spark, new_run):
    rng, table, expected = Random(5), new_run(), {}
    for step in range(10):
        if step % 4 == 3:
            cutoff = date(2025, 1, 24) + timedelta(step)
            table.delete_below("day", cutoff)
            expected = {key: row for key, row in expected.items() if key[1] >= cutoff}
        else:
            rows = rng.sample(counts(range(25, 35), step), 8)
            table.upsert(create_local_df(spark, rows, SCHEMA), KEY)
            expected |= {row[:2]: row for row in rows}
        table.merge_appends(fan_in=3)
        table.vacuum()
        assert_rows_equal(table.read(), expected.values())
    assert table.usage()[0] == len(expected)
