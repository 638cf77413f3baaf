"""Generate a small synthetic market dataset of edge cases: ties, nulls, duplicates, boundary values and malformed text.

Keys are skewed: one symbol, asset, batch, recipient and alert each account for about a third of their table. Timestamps
fall on 30-minute intervals around a daylight saving transition, so that many gaps exactly equal a window's duration.
"""

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import cycle
from random import Random

from bandwatch.schemas import CHANGE_COLUMN, QUOTE_FIELDS
from tests.rows import make_response, make_snapshot, write_tables

START = datetime(2024, 3, 8)
SYMBOLS = [
    "hot",
    "HOT",
    " hot",
    "hot ",
    "",
    "a&<b>",
    "o'k",
    "x_y",
    "é",
    "é",
    "～",
    "🚀",
    "a|",
    "|1",
    'q"\\',
]
SYMBOLS += [f"s{index}" for index in range(6)]
BOUNDS = [
    (-0.1, 0.1),
    (-0.3, 0.3),
    (-5.0, 5.0),
    (None, 0.1),
    (-1e-05, None),
    (None, None),
    (1.0, -1.0),
    (0.0, 0.0),
]
BOUNDS += [(-0.25, 12345678.0)]
RECIPIENTS = [
    "desk@example.invalid",
    "Desk@Example.invalid",
    "no-at-sign",
    "a@b@ÉX.invalid",
    "ends@",
]

CHANGES = [
    "0",
    "0.1",
    "0.104",
    "0.105",
    "-0.105",
    "-0.1",
    "0.3",
    "0.296",
    "5",
    "5.004",
    "-7.25",
    "2.5",
    "60",
    "-0.004",
]
PRICES = [
    "1",
    "1.01",
    "5",
    "0.2",
    "0.004",
    "0.005",
    "2.675",
    "25",
    "0.000000000123456789",
    "1",
    "1.2",
]
EDGE_CASE_VALUES = {
    "symbol": [None, "elevenbytes", "ñññññx"],
    "name": [None, "ñ" * 25, "ñ" * 26, "Renamed", "line\nbreak"],
    "image": [None, "i" * 255, "i" * 256],
    "current_price": [None, "0", "-1", "10000000000000000"],
    "market_cap": [None, "0", "9223372036854775807", "9223372036854775808", "-5"],
    "market_cap_rank": [None, -(2**31)],
    "total_volume": [None, "2.5", "-2.5", "9007199254740993", "-9223372036854775809"],
    "high_24h": [None, "10000000000000000"],
    "low_24h": [None, "-10000000000000000"],
    CHANGE_COLUMN: [None, None, "300000000000000000"],
    "last_updated": [
        *[
            None,
            "",
            "2024-02-30T00:00:00Z",
            "2024-03-08T24:00:00Z",
            "2024-03-08T23:59:60Z",
            "2024-03-08 10:00:00",
        ],
        *["2024-03-08T10:00:00.1234567Z", "2024-03-08T10:00:00Z\n"],
        *["2024-03-08T10:00:00+24:00", "2024-03-08T10:00:00z"],
        *[
            "2024-03-10T02:30:00",
            "2024-03-09T10:00:00.000001Z",
            "1969-12-31T23:59:59.5Z",
            "2024-03-09T10:00:00-23:59",
        ],
    ],
}
EDGE_CASE_BODIES = [
    *[
        None,
        "",
        "[]",
        " [ ] ",
        "null",
        '{"error": 1}',
        '[{"symbol": "cut"',
        '[{"symbol": "x"},]',
        "[] trailing",
        "[]]",
    ],
    *[
        "[{'symbol': 'x'}]",
        '[{"market_cap": NaN}]',
        '[{"market_cap": 01}]',
        "[{1: 2}]",
        '"[]"',
        "[],[]",
    ],
    '[1, null, "text", [2], {"symbol": 7, "name": {"a": 1}, "current_price": "1.5", "market_cap_rank": 1.5, "id": 3}]',
    '[{"last_updated": "2024-03-08T10:00:00Z",\n'
    ' "sym\\u0062ol": "\\u00e9", "market_cap": 1.5E3, "x": {"symbol": "no"}}]',
]
EDGE_CASE_DOCUMENTS = [
    *[
        None,
        "",
        "[]",
        '{"thresholds": []}',
        '{"thresholds": null}',
        '{"thresholds": {}}',
        '{"limits": {}}',
    ],
    *[
        '{"thresholds": {"hot": {"min": 1}}',
        '{"thresholds": {"hot": {"min": 1 "max": 2}}}',
        '{"thresholds": {}} x',
    ],
    *[
        '{"thresholds": {"hot": {"min": 1},}}',
        '[{"thresholds": {}}]',
        '{"thresholds": "{}"}',
    ],
    '{"symbols": "hot", "thresholds": {"hot": 3, "s1": null, "s2": {"min": "-1", "max": true}, "s3": [1]}}',
    '{"symbols": ["hot", "gone", "gone", 5, null], "thresholds": {"hot": {"min": 9}, "5": {"min": -1e0, "max": 4},'
    ' "h\\u006ft": {"min": -2, "max": 2.0}}}',
]


def write(data_dir: str, seed: int = 7) -> None:
    rng = Random(seed)
    history = _generate_history(rng)
    write_tables(
        data_dir,
        market_feed=_add_duplicates(rng, _generate_feed(rng)),
        api_responses=_generate_responses(rng),
        market_history=history,
        alert_bands=[
            (symbol, *bounds)
            for symbol, bounds in zip(
                ["hot", "unquoted", *SYMBOLS[3:-1]], cycle(BOUNDS)
            )
        ],
        alert_configs=_generate_configs(rng),
        mail_attempts=_add_duplicates(rng, _generate_attempts(rng, history)),
    )


def _skewed_choice(rng: Random, choices: Sequence):
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[len(rows) // 2]] * 50
    rng.shuffle(rows)
    return rows


def _generate_record(rng: Random, fetched_at: datetime) -> dict:
    symbol = _skewed_choice(rng, SYMBOLS)
    quoted_at = fetched_at - timedelta(hours=rng.choice([0, 0, 0, 0.5, 1, 24, 25, -1]))
    suffix, utc_offset = rng.choice(
        [("Z", 0), (".000Z", 0), ("", 0), ("+05:30", 5.5), ("-00:30", -0.5)]
    )
    record = {
        "asset_id": rng.choice(
            [f"{symbol}-coin"] * 30 + [None, f"twin-{SYMBOLS.index(symbol) // 3}"]
        ),
        "symbol": symbol,
        "name": "Some Coin",
        "image": "https://example.invalid/logo.png",
        "current_price": rng.choice(PRICES),
        "market_cap": rng.choice(
            ["1000", "1000.4", "999.5", "2000", str(rng.randrange(5000))]
        ),
        "market_cap_rank": rng.randrange(1, 20),
        "total_volume": "500",
        "high_24h": rng.choice(["5", "25"]),
        "low_24h": rng.choice(["0", "0.2"]),
        "price_change_24h": "-0.005",
        CHANGE_COLUMN: rng.choice(CHANGES),
        "last_updated": (quoted_at + timedelta(hours=utc_offset)).isoformat() + suffix,
    }
    return record | {
        name: rng.choice(edge_values)
        for name, edge_values in EDGE_CASE_VALUES.items()
        if rng.random() < 0.04
    }


def _generate_feed(rng: Random) -> list[dict]:
    rows = []
    for seq in range(900):
        fetched_at = START + timedelta(
            minutes=30 * (seq // 3 + rng.choice([0] * 9 + [-5]))
        )
        run_date = fetched_at.date() - timedelta(days=rng.choice([0] * 19 + [2]))
        metadata = {
            "seq": 3 * seq,
            "batch_id": min(seq, 600) // 3,
            "run_date": run_date,
            "fetched_at": fetched_at,
        }
        rows.append(metadata | _generate_record(rng, fetched_at))
    return rows


def _generate_listing(rng: Random, fetched_at: datetime) -> str:
    def serialize_field(name: str, value) -> str:
        is_number = value is not None and QUOTE_FIELDS.get(name, "string") != "string"
        return f'"{name.replace("asset_id", "id")}": {value if is_number else json.dumps(value)}'

    records = [_generate_record(rng, fetched_at) for _ in range(10)]
    objects = [
        ", ".join(
            serialize_field(*field) for field in record.items() if rng.random() > 0.02
        )
        for record in records
    ]
    return "[{" + "}, {".join(objects) + "}]"


def _generate_responses(rng: Random) -> list[dict]:
    rows = []
    for index in range(70 + len(EDGE_CASE_BODIES)):
        fetched_at = START + timedelta(days=rng.randrange(4))
        request = {
            "fetch_id": _skewed_choice(rng, range(8)),
            "page_no": rng.randrange(1, 6),
            "run_date": fetched_at.date(),
        }
        if index < len(EDGE_CASE_BODIES):
            rows.append(
                make_response(5 * index + 1, EDGE_CASE_BODIES[index], **request)
            )
        else:
            request["status_code"] = rng.choice([200] * 16 + [203, 429, 500, None])
            request["vs_currency"] = rng.choice(["usd"] * 12 + ["eur", "USD"])
            rows.append(
                make_response(
                    5 * (index - len(EDGE_CASE_BODIES)),
                    _generate_listing(rng, fetched_at),
                    **request,
                )
            )
    return rows


def _generate_history(rng: Random) -> list[dict]:
    dates = [
        date(2024, 1, 20) + timedelta(days=offset)
        for offset in range(50)
        if offset not in (11, 12, 30)
    ]
    rows = []
    for index, symbol in enumerate(SYMBOLS):
        for snapshot_date in dates[-2:] if symbol == "s0" else dates:
            row = make_snapshot(
                symbol,
                snapshot_date,
                (
                    "1.1"
                    if symbol == "s1"
                    else rng.choice(
                        [0, 0.1, -0.3, 0.3, round(rng.gauss(0, 1 + index), 2)]
                    )
                ),
                name="Some Coin",
                current_price=(
                    "3"
                    if symbol == "s2"
                    else rng.choice(["0", "0.1", "0.3", "1", "3", "9", "12.34"])
                ),
                market_cap=rng.choice([0, 1000, 1000, 2000, rng.randrange(5000)]),
                market_cap_rank=rng.choice([1, 5, -(2**31)]),
                total_volume=rng.choice([7, 2**53 + 1, 2**63 - 1]),
                last_updated=datetime(2024, 3, 10, 2, 30),
            )
            null_fields = {
                name: None
                for name in list(row)[3:]
                if rng.random() < 0.05 or snapshot_date == dates[20]
            }
            if rng.random() < 0.9:
                rows.append(row | null_fields)
    return rows


def _generate_configs(rng: Random) -> list[tuple]:
    def generate_config_json() -> str:
        watchlist = ["hot", *rng.sample(SYMBOLS, 7)]
        thresholds = {
            symbol: dict(zip(("min", "max"), rng.choice(BOUNDS)))
            for symbol in watchlist
        }
        return json.dumps(
            {"symbols": watchlist[1:], "thresholds": thresholds},
            indent=rng.choice([None, 2]),
        )

    bodies = EDGE_CASE_DOCUMENTS + [generate_config_json() for _ in range(30)]
    rng.shuffle(bodies)
    return [
        (
            config_id,
            _skewed_choice(rng, RECIPIENTS),
            datetime(2024, 1, 18) + timedelta(hours=36 * rng.randrange(25)),
            body,
        )
        for config_id, body in enumerate(bodies)
    ]


def _generate_attempts(rng: Random, history: list[dict]) -> list[dict]:
    alert_keys = [
        f"{row['id']}_{condition}"
        for row in rng.sample(history, 40)
        for condition in ("below", "above")
    ]
    return [
        {
            "attempt_id": attempt_id,
            "alert_key": _skewed_choice(
                rng, [*alert_keys, "no-day", "x_2024-02-30_below"]
            ),
            "to_email": _skewed_choice(rng, [*RECIPIENTS, None]),
            "attempted_at": START + timedelta(hours=rng.randrange(72)),
            "status_code": rng.choice([202, 202, 200, 299, 199, 300, 429, 500, None]),
        }
        for attempt_id in range(400)
    ]
