"""A small dataset of edge cases. All of it, including the malformed payloads, is synthetic test data.

Keys are skewed: one user, card, device and merchant each account for a third of the rows, and one payment has many
duplicates. Timestamps are coarse-grained, so ties are common and intervals fall exactly on the jobs' thresholds.
The dates span a daylight saving time transition.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from functools import cache

from txnrisk.functions.scoring import STANDARD_RULES

MERCHANTS = [
    "store_A",
    "Store_a",
    " padded ",
    "comma, inc, ltd",
    'The "Quoted" One',
    "back\\slash",
    "two\nlines",
    "carriage\r\nreturn",
    "Café",
    "Café",
    "متجر \U0001f6d2",
    "",
    None,
]
AMOUNTS = [
    0.5,
    1.0,
    5.0,
    5.01,
    100.0,
    100.01,
    350.0,
    350.005,
    499.49,
    499.5,
    600.0,
    700.0,
    700.01,
    1000.0,
    1.25e7,
]
EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    -0.2,
    -350.0,
    -2.5e7,
    1e-9,
    1e22,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
CURRENCIES = ["USD"] * 6 + ["EUR", "EUR", "GBP", "EGP", "usd", "EUR ", "XTS", "", None]
DAYS = [
    date(2025, 9, 7),
    date(2025, 9, 21),
    date(2025, 9, 30),
    date(2025, 10, 7),
    date(2025, 10, 25),
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"42",
    b'"text"',
    b"not json",
    b'[{"transaction_id": "in_array", "amount": 900}]',
    b'{"transaction_id": "cut", "amount": 900, "mer',
    b'{"transaction_id": "trailing", "amount": 900} junk',
    b'{"transaction_id": "twice"}{"transaction_id": "twice"}',
    b'{"transaction_id": "caf\xe9", "amount": 900}',
    b"\xff\xfe\x00",
    b'{"probe": "ping", "sent": 1.5}',
    b'{"transaction_id": 7, "amount": "900", "score": "1.3", "user_id": 12}',
    b'{"transaction_id": "", "amount": 800.50, "score": 1.20}',
    b'{\n  "transaction_id": "nested", "amount": 2.5e3, "terminal": {"lane": [1, null]}\n}',
    b'{"transaction_id": "wrong_types", "amount": "NaN", "is_high_risk_country": 1, "AMOUNT": 900}',
]
TIMESTAMP_FORMATS = [
    "%Y-%m-%dT%H:%M:%S.%fZ",
    "%Y-%m-%dT%H:%M:%SZ",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S.%f+02:00",
    "%d/%m/%Y",
    "%Y-02-30T%H:%M:%SZ",
    "pending",
]


class _RandomDataGenerator(random.Random):
    def name(self, prefix: str, cardinality: int) -> str | None:
        if self.random() < 1 / 3:
            return f"{prefix}_1"
        return (
            self.choice(["", None])
            if self.random() < 0.08
            else f"{prefix}_{self.randint(2, cardinality)}"
        )

    def moment(self) -> datetime:
        base_time = datetime.combine(
            self.choice(DAYS), datetime.min.time(), UTC
        ) + timedelta(hours=22)
        minutes = self.choice(
            [self.randrange(12), 10 * self.randrange(30), 60 * self.randrange(28)]
        )
        return base_time + timedelta(
            minutes=minutes, microseconds=self.choice([0, 0, 0, 0, 1])
        )

    def amount(self) -> float | None:
        return self.choice(EDGE_CASE_AMOUNTS if self.random() < 0.1 else AMOUNTS)

    def payment(self, transaction_id: str | None) -> dict:
        return {
            "transaction_id": transaction_id,
            "ts": self.moment(),
            "user_id": self.name("user", 400),
            "card_id": self.name("card", 900),
            "amount": self.amount(),
            "currency": self.choice(CURRENCIES),
            "merchant": (
                MERCHANTS[0] if self.random() < 1 / 3 else self.choice(MERCHANTS)
            ),
            "device_id": self.name("dev", 900),
            "ip": self.choice(["unknown", self.name("10.0.0", 40)]),
            "is_high_risk_country": self.choice([True, False, False, False, None]),
            "labels": self.choice(
                [[], [], None, ["fraud"], ["vip", "legit", None, "vip"]]
            ),
        }


def _generate_transactions(rng: _RandomDataGenerator) -> list[dict]:
    rows = [
        rng.payment(rng.choice(["", None]) if rng.random() < 0.05 else f"tx_{n}")
        for n in range(900)
    ]
    rows += [{**rng.choice(rows), "amount": rng.amount()} for _ in range(60)]
    rows += [rng.payment(f"tx_{n}") for n in range(20)]
    rows += [rows[1]] * 150 + [
        {**rows[2], "transaction_id": None, "card_id": "card_1"}
    ] * 100
    # Add a chain of users linked by alternating shared cards and devices, with device IDs that collide with card IDs.
    links = [
        (f"chain_{n * 7 % 9}", f"link_{n // 2}", f"link_{(n + 1) // 2}")
        for n in range(9)
    ]
    rows += [
        rng.payment(user) | {"user_id": user, "card_id": card, "device_id": device}
        for user, card, device in links
    ]
    delays = [0, 1, 1, 600, 601, 4200, -5, 86_400]
    return [
        row
        | {
            "record_id": record_id,
            "received_at": row["ts"] + timedelta(seconds=rng.choice(delays)),
            "ts": None if rng.random() < 0.03 else row["ts"],
        }
        for row, record_id in zip(
            rows, rng.sample(range(10**6), len(rows)), strict=True
        )
    ]


def _generate_messages(rng: _RandomDataGenerator, bodies: list[dict]) -> list[dict]:
    payloads = [
        json.dumps(body, ensure_ascii=rng.random() < 0.5).encode() for body in bodies
    ]
    payloads += MALFORMED_PAYLOADS * 2 + payloads[:1] * (len(bodies) // 2)
    return [
        {
            "message_id": message_id,
            "topic_partition": rng.choice([0, 0, 1, 2]),
            "topic_offset": 2**33 + rng.randrange(len(payloads) // 3),
            "broker_ts": rng.moment() + timedelta(days=rng.choice([0, 3, 5])),
            "payload": payload,
        }
        for payload, message_id in zip(
            payloads, rng.sample(range(10**6), len(payloads)), strict=True
        )
    ]


def _generate_json_safe_payment(rng: _RandomDataGenerator) -> dict:
    """Generate a payment with a new or existing transaction ID and an amount that is valid in standard JSON."""
    return rng.payment(f"tx_{rng.randrange(1200)}") | {
        "amount": rng.choice([*AMOUNTS, -20.0, None])
    }


def _generate_transaction_body(rng: _RandomDataGenerator) -> dict:
    body = _generate_json_safe_payment(rng)
    ts_format = (
        TIMESTAMP_FORMATS[0] if rng.random() < 0.7 else rng.choice(TIMESTAMP_FORMATS)
    )
    return {"timestamp": body.pop("ts").strftime(ts_format), **body}


def _generate_alert_body(rng: _RandomDataGenerator) -> dict:
    body = _generate_json_safe_payment(rng) | {
        "score": rng.choice([1.0, 1.25, 1.9]),
        "labels": None,
        "is_high_risk_country": None,
    }
    body["ingest_ts"] = rng.choice(
        [body.pop("ts").strftime("%Y-%m-%dT%H:%M:%S.250Z")] * 9 + ["soon"]
    )
    return {
        key: value
        for key, value in body.items()
        if value is not None or key == "card_id"
    }


def _generate_queue_lines(rng: _RandomDataGenerator) -> list[dict]:
    def generate_line() -> str:
        payment = _generate_json_safe_payment(rng)
        fields = [
            payment[key]
            for key in (
                "transaction_id",
                "user_id",
                "card_id",
                "amount",
                "currency",
                "merchant",
            )
        ]
        score = rng.choice(["1.0", "1.4", "1.4", "1.9E0", "n/a", "NaN", " 1.2", ""])
        return ",".join(
            [
                f"{payment['ts']:%Y-%m-%d %H:%M:%S}",
                *(str(field or "") for field in fields),
                score,
            ]
        )

    lines = "\n".join(generate_line() for _ in range(400)).split("\n")
    line_suffix = ",tx_odd,user_2,card_2,800.0,USD,store_A,1.2"
    invalid_timestamps = [
        "2025-02-30 10:00:00",
        "2025-10-01 24:00:00",
        "01/10/2025 10:00",
        "2025-10-1 10:00:00",
    ]
    lines += [
        "",
        ",,,,,,,",
        "2025-10-01 10:00:00,,,,,,,",
        *(ts + line_suffix for ts in invalid_timestamps),
    ]
    return [{"queue_line": text} for text in lines + lines[:1] * 200]


def _verdicts(rng: _RandomDataGenerator) -> list[dict]:
    transaction_ids = (
        [f"tx_{rng.randrange(1300)}" for _ in range(700)] + ["tx_1"] * 300 + [""]
    )
    rows = [
        {
            "verdict_id": verdict_id,
            "transaction_id": transaction_id,
            "is_fraud": rng.choice([True, False, False, False, False, None]),
            "origin": rng.choice(["review", "audit", "chargeback", None]),
            "decided_at": rng.moment(),
        }
        for transaction_id, verdict_id in zip(
            transaction_ids, rng.sample(range(10**6), len(transaction_ids)), strict=True
        )
    ]
    return [
        *rows,
        *rows[:30],
        rows[0] | {"verdict_id": -1, "transaction_id": "chain_0", "is_fraud": True},
    ]


def _generate_rule_sets() -> list[dict]:
    first_ts, second_ts = (
        datetime.combine(day, datetime.min.time(), UTC) + timedelta(hours=23)
        for day in DAYS[1:3]
    )
    overrides = [
        {"valid_from": first_ts},
        {"valid_from": second_ts, "large_above": 350.0, "alert_threshold": 0.75},
        {
            "valid_from": second_ts,
            "amount_scale": 800.0,
            "base_cap": 1.2,
            "risk_weight": 0.7,
        },
        {"valid_from": second_ts + timedelta(days=1), "amount_scale": 0.0},
        {"valid_from": None, "base_cap": -0.25, "large_weight": 2.0},
    ]
    return [
        {
            "rule_set_id": rule_set_id,
            "rule_name": f"set {rule_set_id}",
            **vars(STANDARD_RULES),
            **override,
        }
        for rule_set_id, override in enumerate(overrides)
    ]


@cache
def awkward_tables() -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(7)
    rate_keys = [
        (currency, day + timedelta(days=1))
        for currency in ("EUR", " gbp", "USD")
        for day in DAYS * 2
    ]
    return {
        "transactions": _generate_transactions(rng),
        "raw_messages": _generate_messages(
            rng, [_generate_transaction_body(rng) for _ in range(600)]
        ),
        "alert_messages": _generate_messages(
            rng, [_generate_alert_body(rng) for _ in range(300)]
        ),
        "label_queue": _generate_queue_lines(rng),
        "verdicts": _verdicts(rng),
        "rule_sets": _generate_rule_sets(),
        "fx_rates": [
            {
                "rate_id": n,
                "currency": currency,
                "rate_date": day,
                "usd_per_unit": rng.choice([1.1, 1.4, 0.0, None]),
            }
            for n, (currency, day) in enumerate(rate_keys)
        ],
        "scorer_runs": [
            {
                "run_id": f"run_{n}",
                "started_at": rng.moment(),
                "run_seconds": rng.choice([-5, 0, 60, 600, 7200]),
            }
            for n in range(60)
        ]
        + [
            {
                "run_id": "endless",
                "started_at": datetime(2025, 10, 31, tzinfo=UTC),
                "run_seconds": None,
            }
        ],
    }
