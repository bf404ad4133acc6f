import pytest

from tests.support import column, make_response, write_tables
from wickline.cli import main


def test_jobs_command_lists_descriptions(capsys):
    main(["jobs"])
    assert (
        "candle_signals            Indicators and BUY, SELL or HOLD"
        in capsys.readouterr().out
    )


def test_run_command_writes_job_output(spark, data_root, tmp_path):
    main(["run", "sma", f"{data_root}/sf0.001", "--output", str(tmp_path / "sma")])
    assert "SMA_5" in spark.read.parquet(str(tmp_path / "sma")).columns


def test_run_command_accepts_settings_and_overwrites_output_on_rerun(spark, tmp_path):
    data_dir = write_tables(tmp_path, markets=[{"stock_symbol": "A"}])
    output_dir = tmp_path / "polls"
    for end in (600, 120):
        options = f"--output {output_dir} --set start 0 --set end {end}"
        main(f"run poll_requests {data_dir} {options}".split())
    assert column(spark.read.parquet(str(output_dir)), "to_epoch", "to_epoch") == [
        0,
        60,
    ]


def test_ingestion_and_signal_services_populate_table_end_to_end(spark, tmp_path, feed):
    responses = feed("poll_responses")
    responses.add(
        make_response(n, {"s": "ok", "t": [60 * n], "c": [n]}, "BTCIRT")
        for n in (1, 2, 3)
    )
    topics_dir = tmp_path / "topics"
    table_dir = tmp_path / "table"
    signal_options = f"--source {topics_dir} --table {table_dir} --sma-rows 2"
    for command in (
        f"ingest --source {responses.folder} --target {topics_dir} --recovery {tmp_path}/ingest",
        f"serve {signal_options} --recovery {tmp_path}/serve",
        f"rebuild {signal_options}",
        f"compact --table {table_dir}",
    ):
        main(command.split())
    assert column(spark.read.parquet(str(table_dir)), "SMA_2", "local_time") == [
        None,
        1.5,
        2.5,
    ]


def test_rebuild_requires_at_least_one_sink(spark, tmp_path):
    with pytest.raises(SystemExit, match="at least one"):
        main(["rebuild", "--source", str(tmp_path)])
