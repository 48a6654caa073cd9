"""End-to-end CLI tests, from collection to dashboard queries."""

import json

import pytest

from poolflow import cli
from poolflow.commands import COMMANDS
from poolflow.sources.warehouse import Warehouse
from tests import made_up
from tests.comparison import list_outputs
from tests.made_up import PRICE_POOL, get_block_number


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Run a CLI command in the test Spark session, check its exit status, and return its output."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(command: str, status: int = 0) -> str:
        assert cli.main(command.split()) == status
        return "".join(capsys.readouterr())

    return run_command


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0 and f"poolflow {name}" in capsys.readouterr().out


def test_end_to_end_pipeline_from_logs_to_dashboard(run, tables_of, out):
    logs = [
        made_up.v3_swap(PRICE_POOL, get_block_number(offset), tx=offset)
        for offset in range(5)
    ]
    data_dir = tables_of(
        raw_logs=logs,
        block_headers=made_up.make_block_headers(logs),
        pool_contracts=[made_up.make_contract_row(PRICE_POOL)],
    ).data_dir
    warehouse_args = f"--warehouse-dir {out}/warehouse"
    model_args = f"--export-dir {out}/export --model-dir {out}/models --max-lag 2"

    assert "collect them first" in run(
        f"export-features {warehouse_args} --output-dir {out}", status=1
    )
    block_args = f"--blocks {get_block_number(0)}-{get_block_number(3)}"
    assert (
        json.loads(run(f"collect --data-dir {data_dir} {warehouse_args} {block_args}"))[
            "swaps"
        ]
        == 4
    )
    assert "export it first" in run(f"train {model_args}", status=1)
    run(
        f"export-features {warehouse_args} --output-dir {out}/export --run-date 2025-01-05"
    )
    assert json.loads(run(f"train {model_args}"))["train_rows"] == 2
    assert list(json.loads(run(f"predict {model_args}"))["top_pools"]) == [PRICE_POOL]
    assert "0xab00...232b" in run(f"top-growth-pools {model_args} --count 1")
    assert "growth_model_1_2" in run(f"list-models --model-dir {out}/models")
    assert "2025-01-04" in run(
        f"rolling-stats {warehouse_args} --rows 1 --pool {PRICE_POOL}"
    )


def test_scheduled_run_collects_last_day(run, tables_of, out):
    logs = [
        made_up.v3_swap(PRICE_POOL, get_block_number(offset), tx=offset)
        for offset in range(5)
    ]
    data_dir = tables_of(
        raw_logs=logs, block_headers=made_up.make_block_headers(logs)
    ).data_dir
    collect_cmd = f"collect --data-dir {data_dir} --warehouse-dir {out} --last-days 1"
    assert json.loads(run(collect_cmd))["start_block"] == get_block_number(3)
    assert "either a block range" in run(f"{collect_cmd} --blocks 1-2", status=1)


def test_invalid_arguments_exit_with_error_message(run, empty_dir, out):
    assert "does not exist" in run(f"parse-route-log --route-log {out}", status=1)
    backfill_cmd = (
        f"backfill-sampled-days --data-dir {empty_dir} --output-dir {out} --year 2025"
    )
    assert "2025-13" in run(f"{backfill_cmd} --last-month 13", status=1)


def test_refresh_graphs_from_text_files(run, tmp_path, out):
    (tmp_path / "fresh.csv").write_text(made_up.make_route_line(1, "c", "a", "b", 5))
    refresh_cmd = (
        f"refresh-graphs --fresh-log {tmp_path}/fresh.csv --state-dir {out}/state"
    )
    assert "either a publish folder" in run(refresh_cmd, status=1)
    assert json.loads(run(f"{refresh_cmd} --no-publish"))["lines"]["1D"] == 1
    assert list_outputs(out) == ["state"]
    missing_log_cmd = refresh_cmd.replace("fresh.csv", "absent.csv")
    assert '"1D": 1' in run(f"{missing_log_cmd} --no-publish")
    assert "frame_graphs" in run(f"list-superseded --folder {out}/state")


def test_named_query_result_can_be_saved(run, spark, odd_dir, out):
    run(f"--save {out} query --name constraint_report --data-dir {odd_dir}")
    assert spark.read.parquet(out).count() == 8
    assert "constraint_report" in run(
        f"query --name unheard_of --data-dir {odd_dir}", status=1
    )


def test_looks_up_stored_swaps_by_key(run, spark, tables_of, tmp_path, out):
    swaps = [
        {"swap_id": n, "tx_hash": f"0x{n}", "pool_address": "0xa"} for n in range(3)
    ]
    Warehouse(spark, out).swaps.replace(tables_of(stored_swaps=swaps).stored_swaps)
    (tmp_path / "keys.csv").write_text("tx_hash,pool_address\n0x2,0xa\n")
    lookup_cmd = f"look-up-swaps --warehouse-dir {out}"
    run(
        f"--save {out}/found {lookup_cmd} --keys 0x1:0xA 0x7:0xa --key-file {tmp_path}/keys.csv"
    )
    assert sorted(
        row.swap_id for row in spark.read.parquet(f"{out}/found").collect()
    ) == [1, 2]
    assert "HASH:POOL" in run(f"{lookup_cmd} --keys 0x1", status=1)
    assert "both its ends" in run(f"{lookup_cmd} --since 2025-01-01T00:00", status=1)
    assert "load them first" in run(f"attach-warehouse --warehouse-dir {out}", status=1)
    assert "no version 3" in run(
        f"feature-changes --warehouse-dir {out} --from-version 3", 1
    )
