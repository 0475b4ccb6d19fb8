"""Tests for the command-line interface."""

import pytest

from jazida.cli import build_parser, main
from jazida.jobs import JOBS
from tests.builders import utc_timestamp, day, make_order, write_table
from tests.compare import collect_sorted


@pytest.mark.parametrize("name", JOBS)
def test_every_job_prints_help(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    usage = capsys.readouterr().out
    assert "--show" in usage and "--secret" not in usage


def test_options_are_typed_and_run_date_defaults_to_today():
    parser = build_parser(now=utc_timestamp("2030-01-02T03:04"))
    batch_args = parser.parse_args(
        ["daily_batch_build", "--data-dir", "d", "--full-refresh"]
    )
    assert (
        batch_args.run_date == day("2030-01-02")
        and batch_args.full_refresh
        and batch_args.fail_on_error
    )
    command = "stream_bronze_landing --data-dir d --topics a b --batch-size 5 --follow"
    stream_args = parser.parse_args(command.split())
    assert (stream_args.topics, stream_args.batch_size, stream_args.follow) == (
        ["a", "b"],
        5,
        True,
    )


def test_failed_quality_gate_sets_exit_code(spark, odd_dir):
    command = [
        "bronze_freshness_gate",
        "--data-dir",
        odd_dir,
        "--now",
        "2026-09-06T00:00",
    ]
    assert (main(command), main([*command, "--no-fail-on-error"])) == (1, 0)


def test_table_can_be_built_maintained_and_queried(spark, inbox, lake, tmp_path):
    output_args = ["--output-dir", lake.root]
    for order_id in "AB":
        write_table(inbox, "pedidos_vendas", [make_order(order_id, "2026-09-01")])
        assert (
            main(["stream_orders_autoingest", "--data-dir", inbox, *output_args]) == 0
        )
    assert main(["maintain", *output_args]) == 0
    query = "SELECT ano_mes, receita_bruta FROM gld_vendas__receita_canal"
    assert (
        main(["sql", query, *output_args, "--result-dir", str(tmp_path / "result")])
        == 0
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "result"))) == [
        ("2026-09", 200)
    ]
