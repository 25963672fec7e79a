"""Test the command-line interface."""

import pytest

from sentimill.catalog import discover_jobs
from sentimill.cli import main
from tests.support.tables import MODELS, golden, make_prediction, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in discover_jobs())


@pytest.mark.parametrize(("label", "status"), [("positive", 0), ("negative", 1)])
def test_exit_status_reflects_golden_set_result(data, out, label, status):
    write_tables(data, golden_reviews=[golden(1, "good", label)], **MODELS)
    assert (
        main(["evaluate_golden_set", "--data", str(data), "--output", str(out)])
        == status
    )


def test_missing_table_is_reported_without_traceback(data, capsys):
    assert main(["prediction_mix", "--data", str(data)]) == 2
    assert "prediction_log is missing" in capsys.readouterr().err


def test_log_commands_accept_traffic_batch_and_limit(spark, data, out, capsys, caplog):
    predictions = [
        make_prediction(log_id, traffic_batch="ab"[log_id % 2])
        for log_id in range(100, 110)
    ]
    options = [
        "--data",
        write_tables(data, prediction_log=predictions),
        "--traffic-batch",
        "a",
    ]

    assert main(["tail_prediction_log", *options, "--limit", "2"]) == 0
    stdout = capsys.readouterr().out
    assert [log_id for log_id in range(100, 110) if str(log_id) in stdout] == [106, 108]

    assert main(["summarize_prediction_log", *options]) == 0
    assert "5 predictions: 0 positive, 5 negative" in caplog.text

    assert main(["export_traffic_batch", *options, "--save", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 5
