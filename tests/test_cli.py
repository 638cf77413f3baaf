import json

import pytest

from bandwatch import cli
from bandwatch.sources.tables import table_path
from tests.rows import day, listed, make_snapshot, values, write_tables


def test_fetch_load_and_deliver_end_to_end(spark, tmp_path, monkeypatch):
    body = json.dumps([listed("aaa", pct=6), listed("bbb")])
    sent_path = tmp_path / "sent.txt"
    (tmp_path / "rules").write_text('{"thresholds": {"aaa": {"min": -5, "max": 5}}}')

    def send(message) -> int:
        with sent_path.open("a") as sent_file:
            sent_file.write(f"{message.to_email}: {message.subject}\n")
        return 250

    # Stub the market API and the SMTP relay.
    monkeypatch.setattr(cli, "http_getter", lambda url: lambda params: (200, body))
    monkeypatch.setattr(cli, "SmtpSender", lambda *args: send)

    def make_path_args(*options: str) -> list[str]:
        return [f"--{option}={tmp_path / option}" for option in options]

    path_args = make_path_args("responses", "rules", "table", "outbox", "quarantine")
    for checkpoint_args in (make_path_args("checkpoint"), []):
        cli.main(
            [
                "fetch",
                "--url=unused",
                "--run-date=2024-04-01",
                f"--landing={tmp_path / 'responses'}",
            ]
        )
        cli.main(["daily-run", "--to-email=me", *path_args, *checkpoint_args])
        cli.main(["deliver", "--smtp-host=unused", *make_path_args("outbox", "log")])
    assert sent_path.read_text() == "me: Alert: aaa above threshold\n"
    assert values(spark.read.parquet(str(tmp_path / "table")), "id") == [
        "aaa_2024-04-01",
        "bbb_2024-04-01",
    ]


def test_fetch_exits_and_reports_http_status_when_page_fails(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        cli, "http_getter", lambda url: lambda params: (429, "slow down")
    )
    with pytest.raises(
        SystemExit, match="page 1: API request failed with status code 429"
    ):
        cli.main(["fetch", "--url=unused", "--retry-delay=0", f"--landing={tmp_path}"])


def test_lists_queries_and_writes_query_output(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "missed_run_days" in capsys.readouterr().out
    cli.main(["query", "missed_run_days", odd_dir, f"--output={tmp_path / 'out'}"])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_checks_date_range_without_running_load(spark, tmp_path, capsys):
    history = [
        make_snapshot(symbol, day(n), 5) for symbol in ("aaa", "bbb") for n in range(3)
    ]
    data_dir = write_tables(
        tmp_path, market_history=history, alert_bands=[("aaa", -1.0, 1.0)]
    )
    input_args = [
        f"--table={table_path(data_dir, 'market_history')}",
        f"--rules={table_path(data_dir, 'alert_bands')}",
    ]
    cli.main(
        [
            "check",
            *input_args,
            f"--outbox={tmp_path / 'outbox'}",
            f"--first-day={day(1)}",
        ]
    )
    assert "2 breaches, 2 rows without a rule" in capsys.readouterr().out
    assert values(spark.read.parquet(str(tmp_path / "outbox")), "alert_date") == [
        day(1),
        day(2),
    ]
