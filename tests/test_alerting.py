import json
import smtplib
from collections import Counter
from unittest.mock import MagicMock

import pytest
from pyspark import TaskContext

from bandwatch.operators.alerts import (
    MissingBandError,
    check_quotes,
    find_snapshot_breaches,
)
from bandwatch.plans.alerting.history import check_history, find_symbols_without_rules
from bandwatch.plans.alerting.recipients import queue_recipient_alerts, queue_digests
from bandwatch.plans.mail import delivery
from bandwatch.plans.mail.delivery import (
    deliver,
    delivery_log,
    queue_undelivered_breaches,
)
from bandwatch.plans.rules.tuning import propose_bands
from bandwatch.schemas import (
    BAND_SCHEMA,
    CONFIG_SCHEMA,
    FEED_SCHEMA,
    MAIL_ATTEMPT_SCHEMA,
    SNAPSHOT_SCHEMA,
)
from bandwatch.sinks import stores
from bandwatch.sinks.mail import Message, SmtpSender
from bandwatch.sources.threshold_files import (
    InvalidDocumentError,
    read_threshold_files,
    write_threshold_files,
)
from tests.rows import DAY, MIDNIGHT, day, make_df, make_quote, make_snapshot, values

MESSAGE = Message(
    "key", "to@x.invalid", "from@x.invalid", "Subject", "<p>Body</p>", DAY
)


@pytest.fixture
def outbox(spark, tmp_path):
    return stores.outbox(spark, tmp_path / "outbox")


def document(**bands) -> str:
    return json.dumps(
        {
            "thresholds": {
                symbol: {"min": low, "max": high}
                for symbol, (low, high) in bands.items()
            }
        },
        indent=2,
    )


def test_rounded_value_must_be_strictly_outside_bounds_to_breach(spark):
    cases = [
        ("2.5", -0.1, 0.1, "above"),
        ("-1.2", -0.1, 0.1, "below"),
        ("0.1", -0.1, 0.1, None),
        ("-0.1", -0.1, 0.1, None),
        ("0.104", -0.1, 0.1, None),
        ("0.105", -0.1, 0.1, "above"),
        ("-0.105", -0.1, 0.1, "below"),
        ("0.3", -0.3, 0.3, None),
        ("0", 1.0, -1.0, "below"),
        ("-9", None, 0.1, None),
        ("9", None, 0.1, "above"),
        (None, -0.1, 0.1, None),
    ]
    feed = make_df(
        spark,
        FEED_SCHEMA,
        [make_quote(n, f"s{n}", case[0]) for n, case in enumerate(cases)],
    )
    bands = make_df(
        spark, BAND_SCHEMA, [(f"s{n}", *case[1:3]) for n, case in enumerate(cases)]
    )
    assert values(check_quotes(feed, bands), "seq", "condition") == [
        (n, case[3]) for n, case in enumerate(cases)
    ]


def test_alert_has_expected_content_and_addresses(spark, outbox):
    history = make_df(spark, SNAPSHOT_SCHEMA, [make_snapshot("a<b", pct="2.5")])
    bands = make_df(spark, BAND_SCHEMA, [("a<b", None, 0.0001)])
    alert = check_history(
        history, bands, outbox, to_email="to@x.invalid", from_email="from@x.invalid"
    ).alerts.head()

    assert alert.subject == "Alert: a<b above threshold"
    assert alert.body == (
        "<p>The 24h price change percentage for a&lt;b is 2.50%, "
        "which is above the set thresholds of None% minimum and 0.0001% maximum.</p>"
    )
    assert (
        alert.log_line
        == "Alert sent for a<b. Condition: above. Price change percentage: 2.50%"
    )
    message = (
        "a<b_2024-04-01_above",
        "to@x.invalid",
        "from@x.invalid",
        alert.subject,
        alert.body,
        DAY,
    )
    assert outbox.read().collect() == [message]


def test_overlapping_checks_queue_each_breach_once(spark, outbox):
    history = make_df(
        spark,
        SNAPSHOT_SCHEMA,
        [make_snapshot("aaa", day(n), 5) for n in range(4)]
        + [make_snapshot("AAA", day(1), 5)],
    )
    bands = make_df(spark, BAND_SCHEMA, [("aaa", -1.0, 1.0)])

    result = check_history(history, bands, outbox, first_day=day(1), last_day=day(2))
    assert values(outbox.read(), "alert_date") == [day(1), day(2)]
    assert values(result.without_rule, "symbol") == ["AAA"]
    check_history(history, bands, outbox)
    assert values(outbox.read(), "alert_date") == [day(n) for n in range(4)]


def test_strict_mode_raises_on_symbol_without_rule(spark, outbox):
    history = make_df(
        spark, SNAPSHOT_SCHEMA, [make_snapshot("aaa", pct=5), make_snapshot("Aaa ")]
    )
    bands = make_df(spark, BAND_SCHEMA, [("aaa", -1.0, 1.0)])
    assert values(
        find_symbols_without_rules(history, bands), "symbol", "near_rule"
    ) == [("Aaa ", "aaa")]
    with pytest.raises(MissingBandError, match="'Aaa '"):
        find_symbols_without_rules(history, bands, strict=True)
    with pytest.raises(MissingBandError):
        check_history(history, bands, outbox, strict=True)
    assert not outbox.exists()


def test_recipient_alerts_use_latest_valid_config(spark, outbox, tmp_path):
    configs = [
        (1, "ann@x.invalid", MIDNIGHT, document(aaa=(-1, 1))),
        (2, "ann@x.invalid", MIDNIGHT, document(bbb=(-1, 1))),
        (3, "ann@x.invalid", MIDNIGHT, '{"thresholds": {'),
        (4, "bob@x.invalid", MIDNIGHT, document(aaa=(-1, 1), bbb=(-1, 1))),
    ]
    configs = make_df(spark, CONFIG_SCHEMA, configs)
    history = make_df(
        spark,
        SNAPSHOT_SCHEMA,
        [make_snapshot("aaa", pct=2), make_snapshot("bbb", pct=-3)],
    )

    quarantine = stores.config_quarantine(spark, tmp_path / "unusable")
    queue_recipient_alerts(configs, history, outbox, quarantine)
    assert values(outbox.read(), "to_email", "alert_key") == [
        ("ann@x.invalid", "bbb_2024-04-01_below"),
        ("bob@x.invalid", "aaa_2024-04-01_above"),
        ("bob@x.invalid", "bbb_2024-04-01_below"),
    ]
    assert values(quarantine.read(), "config_id", "body") == [(3, '{"thresholds": {')]

    digests = stores.outbox(spark, tmp_path / "digests")
    assert values(queue_digests(configs, history, digests), "top_symbols") == [
        "bbb",
        "bbb,aaa",
    ]
    assert values(digests.read(), "to_email") == ["ann@x.invalid", "bob@x.invalid"]


def test_threshold_files_round_trip(spark, tmp_path):
    bands = [
        ("", -0.1, 0.1),
        ('q"\\', None, 1e-7),
        ("é🚀", 5.0, -5.0),
        ("none", None, None),
    ]
    bands += [(f"s{n}", -n / 3, n * 1e20) for n in range(20)]
    write_threshold_files(
        make_df(spark, BAND_SCHEMA, bands), str(tmp_path / "rules"), rules_per_file=5
    )

    documents = [
        json.loads(file.read_text())
        for file in (tmp_path / "rules").glob("*.json")
        if file.stat().st_size
    ]
    assert len(documents) > 1
    assert all(
        document["symbols"] == list(document["thresholds"]) for document in documents
    )
    assert set(read_threshold_files(spark, str(tmp_path / "rules")).collect()) == set(
        bands
    )


def test_invalid_threshold_file_raises(spark, tmp_path):
    (tmp_path / "a.json").write_text(document(aaa=(-1, 1), bbb=(-1, 1)))
    (tmp_path / "b.json").write_text(document(aaa=(-2, 2)))
    assert values(read_threshold_files(spark, str(tmp_path)), "symbol", "max_t") == [
        ("aaa", 2),
        ("bbb", 1),
    ]
    (tmp_path / "c.json").write_text('{"limits": {}}')
    with pytest.raises(InvalidDocumentError, match="c.json"):
        read_threshold_files(spark, str(tmp_path))
    (tmp_path / "d.json").touch()
    with pytest.raises(InvalidDocumentError, match="d.json"):
        read_threshold_files(spark, str(tmp_path / "d.json"))


def test_proposed_bands_produce_predicted_alert_count(spark, outbox, tmp_path):
    history = make_df(
        spark,
        SNAPSHOT_SCHEMA,
        [make_snapshot("aaa", day(n), n / 10) for n in range(1, 41)]
        + [make_snapshot("young")],
    )
    proposal = propose_bands(
        history, make_df(spark, BAND_SCHEMA, []), str(tmp_path / "proposed")
    ).head()
    bands = read_threshold_files(spark, str(tmp_path / "proposed"))
    assert bands.collect() == [("aaa", 0.2, 3.8)]
    assert (
        check_history(history, bands, outbox).alerts.count() == proposal.new_alerts == 3
    )


def test_delivery_continues_after_failures_and_retries_only_failed_messages(
    spark, outbox, tmp_path
):
    symbols = ["fine", "down", "busy", "past"]
    history = make_df(
        spark, SNAPSHOT_SCHEMA, [make_snapshot(symbol, pct=5) for symbol in symbols]
    )
    check_history(
        history,
        make_df(spark, BAND_SCHEMA, [(symbol, -1.0, 1.0) for symbol in symbols]),
        outbox,
        to_email="me",
    )
    already_sent = [("past_2024-04-01_above", "me"), ("fine_2024-04-01_above", "you")]
    past_attempts = [
        (attempt_id, key, to_email, MIDNIGHT, 202, None)
        for attempt_id, (key, to_email) in enumerate(already_sent)
    ]
    past_attempts, log, calls_path = (
        make_df(spark, MAIL_ATTEMPT_SCHEMA, past_attempts),
        delivery_log(spark, tmp_path / "log"),
        tmp_path / "calls",
    )

    def run_delivery(status_codes: dict, **options) -> tuple[list, list]:
        def send(message: Message) -> int:
            with calls_path.open("a") as calls_file:
                calls_file.write(message.alert_key[:4] + "\n")
            return status_codes[message.alert_key[:4]]

        calls_path.write_text("")
        result = deliver(outbox, log, send, past_attempts, connections=1, **options)
        outcomes = [
            row[1:] for row in values(result, "alert_key", "status", "status_code")
        ]
        return outcomes, sorted(calls_path.read_text().split())

    outcomes, attempted_symbols = run_delivery({"fine": 202, "busy": 429})
    assert outcomes == [
        ("failed", 429),
        ("failed", None),
        ("sent", 202),
        ("already_sent", None),
    ]
    assert attempted_symbols == ["busy", "down", "fine"]
    assert values(log.read(), "error_text") == [
        None,
        "KeyError: 'down'",
        "refused with status code 429",
    ]

    outcomes, attempted_symbols = run_delivery(dict.fromkeys(symbols, 202))
    assert [status for status, _ in outcomes] == [
        "sent",
        "sent",
        "already_sent",
        "already_sent",
    ]
    assert attempted_symbols == ["busy", "down"]
    assert run_delivery({})[1] == []
    assert run_delivery(dict.fromkeys(symbols, 202), resend=True, since=DAY)[
        1
    ] == sorted(symbols)
    assert run_delivery({}, resend=True, since=day(1)) == ([], [])


def test_smtp_sender_logs_in_once_and_only_over_tls(monkeypatch):
    monkeypatch.setattr(smtplib, "SMTP", mock_smtp := MagicMock())
    # These are dummy credentials for this test.
    sender = SmtpSender("relay.invalid", login=("user", "not-a-password"))
    assert [sender(MESSAGE), sender(MESSAGE)] == [250, 250]
    sender.close()

    connection = mock_smtp.return_value
    assert [call[0] for call in connection.method_calls] == [
        "starttls",
        "login",
        *["send_message"] * 2,
        "quit",
        "close",
    ]
    mail = connection.send_message.call_args.args[0]
    assert (mail["To"], mail.get_content_type(), mail.get_content()) == (
        "to@x.invalid",
        "text/html",
        "<p>Body</p>\n",
    )


def test_smtp_sender_reconnects_after_disconnect_but_not_after_refused_recipient(
    monkeypatch,
):
    monkeypatch.setattr(smtplib, "SMTP", mock_smtp := MagicMock())
    errors = [smtplib.SMTPRecipientsRefused({}), smtplib.SMTPServerDisconnected()]
    mock_smtp.return_value.send_message.side_effect = [*errors, None]
    sender = SmtpSender("relay.invalid")
    for error in errors:
        with pytest.raises(type(error)):
            sender(MESSAGE)
    assert mock_smtp.call_count == 1
    assert sender(MESSAGE) == 250 and mock_smtp.call_count == 2


def test_interrupted_delivery_resends_only_in_flight_batch(spark, outbox, tmp_path):
    history = make_df(
        spark, SNAPSHOT_SCHEMA, [make_snapshot(f"s{n}", pct=5) for n in range(40)]
    )
    check_history(
        history,
        make_df(spark, BAND_SCHEMA, [(f"s{n}", -1.0, 1.0) for n in range(40)]),
        outbox,
    )
    log = delivery_log(spark, tmp_path / "log")
    calls_path = tmp_path / "calls"
    calls_path.touch()

    def make_sender_failing_after(max_messages: int):
        def send(message: Message) -> int:
            if len(calls_path.read_text().split()) == max_messages:
                raise SystemExit("stopped")
            with calls_path.open("a") as calls_file:
                calls_file.write(message.alert_key + "\n")
            return 202

        return send

    with pytest.raises(Exception, match="stopped"):
        deliver(outbox, log, make_sender_failing_after(35), connections=1, slice_size=5)
    logged_keys = values(log.read(), "alert_key")
    assert 30 < len(logged_keys) <= 35 and logged_keys == sorted(
        calls_path.read_text().split()[: len(logged_keys)]
    )

    deliver(outbox, log, make_sender_failing_after(-1), connections=1, slice_size=5)
    assert sorted(logged_keys + calls_path.read_text().split()[35:]) == values(
        outbox.read(), "alert_key"
    )


@pytest.mark.parametrize(
    ("connections", "slice_size", "expected"),
    [(1, None, [5] * 4), (3, None, [15, 5]), (30, 12, [12, 8])],
)
def test_batch_size_scales_with_connections_unless_specified(
    spark, outbox, tmp_path, monkeypatch, connections, slice_size, expected
):
    monkeypatch.setattr(delivery, "MESSAGES_PER_CONNECTION", 5)
    history = make_df(
        spark, SNAPSHOT_SCHEMA, [make_snapshot(f"s{n}", pct=5) for n in range(20)]
    )
    check_history(
        history,
        make_df(spark, BAND_SCHEMA, [(f"s{n}", -1.0, 1.0) for n in range(20)]),
        outbox,
    )

    def fail_with_stage_id(message: Message) -> int:
        raise ConnectionError(TaskContext.get().stageId())

    log = delivery_log(spark, tmp_path / "log")
    result = deliver(
        outbox, log, fail_with_stage_id, connections=connections, slice_size=slice_size
    )
    assert (
        sorted(Counter(values(result, "error_text")).values(), reverse=True) == expected
    )
    with pytest.raises(ValueError, match="at least one message"):
        deliver(outbox, log, fail_with_stage_id, slice_size=0)


def test_previously_delivered_messages_are_not_queued(spark, outbox):
    history = make_df(
        spark, SNAPSHOT_SCHEMA, [make_snapshot("aaa", day(n), 5) for n in range(3)]
    )
    past_attempts = [
        (n, f"aaa_{day(n)}_above", "me", MIDNIGHT, status, None)
        for n, status in enumerate([202, 500])
    ]
    breaches = find_snapshot_breaches(
        history, make_df(spark, BAND_SCHEMA, [("aaa", -1.0, 1.0)])
    )
    assert values(
        queue_undelivered_breaches(
            breaches,
            make_df(spark, MAIL_ATTEMPT_SCHEMA, past_attempts * 2),
            outbox,
            "me",
        ),
        "inserted_at",
    ) == [DAY]
    assert values(outbox.read(), "alert_date") == [day(1), day(2)]


def test_unmatched_rows_are_reported_until_rule_is_added(spark, outbox, tmp_path):
    history = make_df(
        spark, SNAPSHOT_SCHEMA, [make_snapshot("aaa"), make_snapshot("new")]
    )
    report_path = str(tmp_path / "unruled")
    for symbols_with_rules, expected in (
        (["aaa"], ["new_2024-04-01"]),
        (["aaa", "new"], []),
    ):
        bands = make_df(
            spark, BAND_SCHEMA, [(symbol, -1.0, 1.0) for symbol in symbols_with_rules]
        )
        check_history(history, bands, outbox, unruled_report=report_path)
        assert values(spark.read.parquet(report_path), "id") == expected
