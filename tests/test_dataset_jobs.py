"""Tests for dataset exports, analyst SQL views and dashboard lookups."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from poolflow.errors import NotFoundError
from poolflow.jobs import dashboard, datasets, views
from poolflow.operators import features
from poolflow.plans.features import pool_directory, pool_history
from poolflow.sources.datasets import (
    DATASET_LAYOUT,
    POOL_HISTORIES_NAME,
    read_dataset,
    read_pool_history,
    read_latest_dataset,
    read_recent_days,
)
from poolflow.sources.storage import Storage
from poolflow.sources.swap_files import DAILY_SWAPS_LAYOUT, daily_file_name
from poolflow.sources.tables import Tables
from tests.comparison import (
    assert_rows_equal,
    assert_frames_equal,
    list_outputs,
    read_csv_output,
    collect_rows,
)
from tests.made_up import PRICE_POOL, day, make_metric_row, to_mixed_case, make_pool_row


@pytest.fixture(scope="module")
def export(spark, odd_dir, tmp_path_factory):
    tables = Tables(spark, odd_dir)
    export_dir = str(tmp_path_factory.mktemp("export"))
    datasets.export_features(
        tables.daily_metrics.limit(5), tables.pools, export_dir, day(0)
    )
    result = datasets.export_features(
        tables.daily_metrics, tables.pools, export_dir, day(1)
    )
    return export_dir, result.report


def test_export_adds_dated_snapshots_and_overwrites_latest(export):
    export_dir, report = export
    row_count_keys = {
        "dataset": "rows",
        "test_data": "test_rows",
        "training_data": "training_rows",
    }
    snapshots = ("2025-01-01", "2025-01-02", "latest")
    file_names = [
        f"pool_{name}_{snapshot}.csv"
        for name in row_count_keys
        for snapshot in snapshots
    ]
    assert list_outputs(export_dir) == sorted([*file_names, POOL_HISTORIES_NAME])
    assert report["training_rows"] == report["rows"] * 4 // 5

    def read_keys(name: str, snapshot: str) -> list:
        rows = read_csv_output(f"{export_dir}/pool_{name}_{snapshot}.csv")
        return sorted((row["poolAddress"], row["date"]) for row in rows)

    for name, count_key in row_count_keys.items():
        assert read_keys(name, "latest") == read_keys(name, "2025-01-02")
        assert len(read_keys(name, "latest")) == report[count_key]
    all_keys = read_keys("dataset", "latest")
    assert (
        sorted(read_keys("training_data", "latest") + read_keys("test_data", "latest"))
        == all_keys
    )
    assert report["pools"] == len({pool for pool, _ in all_keys})


def test_full_export_is_sorted_by_date_and_tx_count_descending(export):
    rows = read_csv_output(f"{export[0]}/pool_dataset_latest.csv")
    sort_keys = [(row["date"], int(row["tx_count"])) for row in rows]
    assert sort_keys == sorted(sort_keys, reverse=True)
    assert (
        list(rows[0]) == DATASET_LAYOUT.headings and len(DATASET_LAYOUT.headings) == 25
    )
    assert rows[0]["target_tx_3d_ahead"] == ""


def test_read_pool_history_pushes_down_filter_and_scans_one_file(spark, export):
    history_df = read_pool_history(spark, export[0], PRICE_POOL)
    assert history_df.collect()
    scan = history_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert f"EqualTo(pool_address,{PRICE_POOL})" in scan.metadata().apply(
        "PushedFilters"
    )
    files = list(Path(export[0], POOL_HISTORIES_NAME).glob("*/*.parquet"))
    assert scan.metrics().apply("numFiles").value() == 1 < len(files)


def test_pool_list_scans_only_latest_date(spark, odd_dir, export):
    recent_df = read_recent_days(spark, export[0])
    assert {str(row.metric_date) for row in recent_df.collect()} == {
        export[1]["last_date"]
    }
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.metrics().apply("numOutputRows").value()
        == pool_directory(spark, odd_dir).count()
    )


@pytest.mark.parametrize("unfinished", ["nothing", POOL_HISTORIES_NAME])
def test_dashboard_results_from_export_match_source_queries(
    spark, odd_dir, export, monkeypatch, unfinished
):
    def fake_is_complete(storage, path, real_is_complete=Storage.is_complete) -> bool:
        return real_is_complete(storage, path) and not path.endswith(unfinished)

    monkeypatch.setattr(Storage, "is_complete", fake_is_complete)
    assert_frames_equal(
        dashboard.list_pools(spark, export[0]), pool_directory(spark, odd_dir)
    )
    history = collect_rows(dashboard.pool_history(spark, export[0], PRICE_POOL))
    assert history == collect_rows(pool_history(spark, odd_dir)) == sorted(history)


def test_failed_export_leaves_complete_dataset_readable(
    spark, tables_of, out, monkeypatch
):
    tables = tables_of(
        daily_metrics=[make_metric_row(PRICE_POOL, 0, 4)],
        pools=[make_pool_row(PRICE_POOL)],
    )
    real_write_dataset = datasets.write_dataset
    datasets.export_features(tables.daily_metrics, tables.pools, out, day(0))
    for snapshot in ("latest", "2025-01-01"):

        def write_or_fail(
            df, date_column, folder, name, failing_name=f"pool_dataset_{snapshot}.csv"
        ):
            if name == failing_name:
                df = df.withColumn("fee", raise_error("pool_address").cast("int"))
            return real_write_dataset(df, date_column, folder, name)

        monkeypatch.setattr(datasets, "write_dataset", write_or_fail)
        with pytest.raises(PySparkException):
            datasets.export_features(tables.daily_metrics, tables.pools, out, day(0))
        assert read_latest_dataset(spark, out).first().tx_count == 4
        assert dashboard.list_pools(spark, out).first().tx_count == 4


def test_dashboard_errors_identify_missing_resource(spark, export, out):
    with pytest.raises(NotFoundError, match="was not found"):
        dashboard.pool_history(spark, export[0], to_mixed_case(PRICE_POOL))
    with pytest.raises(NotFoundError, match="dataset"):
        dashboard.list_pools(spark, out)
    with pytest.raises(NotFoundError, match="no model for horizon 3"):
        dashboard.top_growth_pools(spark, export[0], out, horizon=3)


def test_views_and_lookup_function_are_queryable_from_sql(spark, tables_of, out):
    metric_rows = [
        make_metric_row(PRICE_POOL, *day_count)
        for day_count in {-40: 2, 0: 4, 7: 6}.items()
    ]
    tables = tables_of(daily_metrics=metric_rows, pools=[make_pool_row(PRICE_POOL)])
    views.register_all(tables.daily_metrics, tables.pools)
    assert_rows_equal(
        spark.sql("SELECT tx_count_cumulative FROM v_pool_features"),
        [(2,), (6,), (12,)],
    )
    assert_rows_equal(
        spark.sql("SELECT target_tx_7d_ahead FROM v_training_data"), [(6,), (None,)]
    )
    lookup_sql = "SELECT metric_date, tx_growth_rate FROM get_pool_features('{}')"
    assert_rows_equal(
        spark.sql(lookup_sql.format(f"\t{to_mixed_case(PRICE_POOL)} ")), [(day(7), 0.5)]
    )
    assert_rows_equal(spark.sql(lookup_sql.format("0x0")), [])

    result = views.export_training_view(
        tables.daily_metrics, tables.pools, out, today=day(-3)
    )
    rows = read_csv_output(result.report["path"])
    assert [row["tx_count"] for row in rows] == ["2", "4", "6"]


def test_single_pool_rolling_stats_use_full_history(tables_of):
    metric_rows = [
        make_metric_row(pool, offset, 10)
        for pool in (PRICE_POOL, "other")
        for offset in range(9)
    ]
    metrics_df = tables_of(daily_metrics=metric_rows).daily_metrics
    stats_df = features.get_recent_stats(metrics_df, 2, to_mixed_case(PRICE_POOL))
    assert_rows_equal(
        stats_df.select("metric_date", "tx_count_cumulative"),
        [(day(7), 80), (day(8), 90)],
    )


def write_daily_csv(folder: Path, offset: int) -> None:
    lines = [
        DAILY_SWAPS_LAYOUT.header,
        *(f"1,0x1,{pool},{day(offset)}" for pool in ("b", "a")),
    ]
    (folder / daily_file_name(day(offset))).write_text("\n".join(lines))


def test_builds_features_and_modelling_datasets_from_daily_files(spark, tmp_path, out):
    for offset in (0, 9):
        write_daily_csv(tmp_path, offset)
    (tmp_path / daily_file_name(day(3))).write_bytes(
        b"\x00\xff"
    )  # Intentionally corrupt file
    result = datasets.build_stablecoin_features_from_files(
        spark, str(tmp_path), out, "/absent.csv"
    )
    assert result.report["skipped_files"] == [daily_file_name(day(3))]
    assert (result.report["rows"], result.report["pools"]) == (20, 2)

    features_df = read_dataset(spark, result.report["path"], "swap_date")
    report = datasets.build_modelling_datasets(features_df, out).report
    date_range = {"first_date": "2025-01-09", "last_date": "2025-01-10"}
    assert report["test"] == {"rows": 4, "pools": 2, **date_range}
    training_rows = read_csv_output(f"{out}/pool_stablecoin_training.csv")
    expected_order = [(str(day(offset)), pool) for offset in range(8) for pool in "ab"]
    assert [
        (row["date"], row["poolAddress"]) for row in training_rows
    ] == expected_order
    assert (len(training_rows[0]), training_rows[0]["pool_name"]) == (
        25,
        "Unknown Pool",
    )

    non_stablecoin_df = features_df.replace("stablecoin", "other", "pool_type")
    assert datasets.build_modelling_datasets(non_stablecoin_df, f"{out}/none").stopped
    assert list_outputs(f"{out}/none") == []


def test_writes_no_dataset_without_input_files(spark, tmp_path, out):
    assert datasets.build_stablecoin_features_from_files(
        spark, str(tmp_path), out
    ).stopped
    assert list_outputs(out) == []


def test_period_datasets_are_rebuilt_when_new_files_arrive(spark, tmp_path, out):
    write_daily_csv(tmp_path, 0)
    for offset, expected_count in ((31, 1), (40, 16)):
        write_daily_csv(tmp_path, offset)
        datasets.build_period_datasets_from_files(
            spark, str(tmp_path), out, ["2025-02", "2025-03"]
        )
        training_rows = read_csv_output(
            f"{out}/pool_2025-02_to_2025-03_stablecoin_training.csv"
        )
        assert (len(training_rows), len(list_outputs(out))) == (expected_count, 4)
