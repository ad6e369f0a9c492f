"""Generate small input tables of edge-case rows. All values are synthetic.

Values are sampled from short lists, so duplicate keys, timestamp ties and spelling collisions
are frequent.
"""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.rows import create_arrow_table, to_epoch_millis
from vaultloom.plans.orders import ORDERS
from vaultloom.sources.feeds import (
    BILLING,
    ISSUE,
    MASTER,
    MASTER_EDITS,
    PAYMENT,
    TRAFFIC,
)
from vaultloom.sources.launches import RESPONSES

USER_IDS = [7, 7, 7, 7, 1, 2, 3, 4, 0, -5, 2**62, None]
YEARS = [
    1970,
    2009,
    2010,
    2012,
    2013,
    2013,
    2014,
    2016,
    2018,
    2019,
    2019,
    2020,
    2020,
    2020,
    2021,
]
YEARS += [1500, 2023, 9999]
MONTH_DAYS = [
    "01-01",
    "01-02",
    "02-01",
    "02-15",
    "02-16",
    "10-02",
    "11-30",
    "12-01",
    "12-31",
]
TIME_SUFFIXES = [
    "",
    "",
    " 00:00:00",
    " 00:30:00",
    "T01:00:00.001",
    " 12:00:00.5",
    " 23:59:59.999999",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    " ",
    "2016",
    "2016-02-30",
    "31.05.2016",
    "2016-1-1",
    "2016-01-01 24:00:00",
]
INVALID_TIMESTAMPS += [
    "2020-01-01\n",
    "\t2020-01-01",
    "2020-01-01T00:00:00Z",
    "0000-01-01",
]
AMOUNTS = ["100", "100.0", " 100.00 ", "+5.5", "-12.75", "0", "-0.5", "0.01", "450"]
AMOUNTS += ["007", "640.25"]
AMOUNTS = AMOUNTS * 3 + [
    "2147483647.99",
    "2147483648",
    "-2147483648.9",
    None,
    "",
    "1e3",
    "3,50",
]
PERIODS = [
    "2020-01",
    "2020-01",
    " 2020-01 ",
    "2019-12",
    "2020-13",
    "q1",
    "Q1",
    "",
    None,
    "^^",
]
SERVICES = ["TV", " tv ", "Интернет", "интернет", "Télé", "TV||Mini", "^^", "", None]
TARIFFS = ["Mini", "mini ", "Maxi", "Gigabyte", "Mini||Mini", "Ёлка", "^^", " ", None]
TEXTS = [
    "plain",
    " padded ",
    'say "hi", twice',
    "a\\b\\",
    "two\nlines",
    "cr\r\nlf",
    "🚀",
    "",
    None,
]


class _RandomValueGenerator(Random):
    def pick(self, *values: object) -> object:
        return self.choice(values)

    def iso_time(self) -> str:
        return f"{self.choice(YEARS)}-{self.choice(MONTH_DAYS)}{self.choice(TIME_SUFFIXES)}"

    def time(self) -> datetime:
        return datetime.fromisoformat(self.iso_time())

    def raw_time(self) -> str | None:
        text = self.iso_time()
        return self.pick(*[text] * 8, f"  {text} ", self.choice(INVALID_TIMESTAMPS))


def _generate_payment(dice: _RandomValueGenerator) -> tuple:
    return (
        dice.choice(USER_IDS),
        dice.pick("VISA", " visa", "MIR", "МИР", "^^", "", None),
        dice.pick(1, 1, 2, 2**40, None),
        dice.pick("A-1", "a-1 ", "A-2", "555", "^^", "", None, None),
        dice.pick("555", "555", " 555", "556", "", None),
        dice.choice(PERIODS),
        dice.raw_time(),
        dice.choice(AMOUNTS),
    )


def _generate_charge(dice: _RandomValueGenerator) -> tuple:
    return (
        *map(dice.choice, (USER_IDS, PERIODS, SERVICES, TARIFFS, AMOUNTS)),
        dice.raw_time(),
    )


def _generate_ticket(dice: _RandomValueGenerator) -> tuple:
    return (
        dice.pick(
            "7", "7", " 007 ", "7", "1", "2", "99", str(10**18 - 1), "guest", "-5", None
        ),
        dice.raw_time(),
        dice.pick(dice.raw_time(), dice.raw_time(), None),
        dice.pick(*["Connect", "Disconnect"] * 3, "Setup Environment", "connect", None),
        dice.choice(TEXTS),
        dice.choice(SERVICES),
    )


def _generate_traffic_record(dice: _RandomValueGenerator) -> tuple:
    return (
        dice.choice(USER_IDS),
        dice.pick(
            *[to_epoch_millis(dice.time())] * 9,
            dice.pick(None, 0, -1, 2**63 - 1, -(2**63)),
        ),
        dice.pick("d001", "d001", " D001", "d002", "^^", "", None),
        dice.pick("10.0.0.1", "10.0.0.1", "10.0.0.2", "fe80::a", " FE80::A", "", None),
        dice.pick(0, 10, 5000, -1, None),
        dice.pick(0, 10, 70000, 2**40, -1, None),
    )


def _generate_attributes(dice: _RandomValueGenerator) -> tuple:
    default_attributes = ("company", "North", datetime(2013, 1, 1), "prepaid", False)
    random_attributes = (
        dice.pick("company", " Company", "individual", "", None),
        dice.pick("North", "north ", "Юг", None),
        dice.pick(dice.time(), dice.time(), None),
        dice.pick("prepaid", "postpaid", None),
        dice.pick(True, False, None),
    )
    return dice.pick(default_attributes, random_attributes, random_attributes)


def _generate_launch(dice: _RandomValueGenerator) -> dict:
    rocket_id = dice.pick(
        "falcon9", "falcon9", "falcon1", "Falcon9", "all", "a/b", None
    )
    launch = {
        "flight_number": dice.pick(dice.randrange(20), dice.randrange(20), 2**40, None),
        "mission_name": dice.choice(TEXTS),
        "launch_year": dice.pick(
            "2020", "2020", "2005", "2004", "TBD", " 2020", "20200", None
        ),
        "launch_date_utc": dice.iso_time(),
        "rocket": dice.pick(
            *[{"rocket_id": rocket_id, "rocket_name": dice.choice(TEXTS)}] * 4, None
        ),
        "launch_site": dice.pick({"site_name_long": dice.choice(TEXTS)}, {}, None),
        "launch_success": dice.pick(True, False, None),
        "launch_failure_details": dice.pick(
            {"reason": dice.choice(TEXTS)}, {"time": 1}, None
        ),
        "links": [{"unused": True}],
    }
    return {name: value for name, value in launch.items() if dice.random() < 0.9}


def _generate_response_body(dice: _RandomValueGenerator) -> str | None:
    launches = [_generate_launch(dice) for _ in range(dice.randrange(5))]
    body = json.dumps(
        launches, indent=dice.pick(None, 2), ensure_ascii=dice.pick(True, False)
    )
    malformed_bodies = [
        None,
        "",
        body[:-1],
        body + body,
        "{}",
        "[1]",
        "[{}, null]",
        "<html>",
        "null",
    ]
    return dice.pick(body, body, body, dice.choice(malformed_bodies))


def write_tables(output_dir: Path, rows: int, seed: int = 0) -> str:
    """Write all input tables and return the directory. Larger tables get about `rows` rows."""
    rng = _RandomValueGenerator(seed)

    def add_duplicates(records: list[tuple]) -> list[tuple]:
        return records + rng.sample(records, len(records) // 10)

    def generate_feed_rows(make_row) -> list[tuple]:
        return [
            (*row, rng.time())
            for row in add_duplicates([make_row(rng) for _ in range(rows)])
        ]

    def generate_edit(edit_id: int) -> tuple:
        user_id = rng.pick(7, 7, 1, 2, 50)
        return (
            edit_id,
            user_id,
            *_generate_attributes(rng),
            rng.time(),
            rng.random() < 0.2,
        )

    def generate_order() -> tuple:
        order_date = rng.pick(*[rng.time()] * 9, None)
        customer_id = rng.choice(USER_IDS)
        status = rng.pick("O", "o ", "F", None)
        return customer_id, status, order_date, rng.pick("1-URGENT", "", None)

    tables = [
        (PAYMENT, generate_feed_rows(_generate_payment)),
        (BILLING, generate_feed_rows(_generate_charge)),
        (ISSUE, generate_feed_rows(_generate_ticket)),
        (TRAFFIC, generate_feed_rows(_generate_traffic_record)),
        (
            MASTER,
            [(user_id, *_generate_attributes(rng)) for user_id in range(2, rows // 20)],
        ),
        (MASTER_EDITS, add_duplicates([generate_edit(n) for n in range(rows // 4)])),
        (
            RESPONSES,
            [(n, rng.time(), _generate_response_body(rng)) for n in range(rows // 4)],
        ),
        (ORDERS, [generate_order() for _ in range(rows // 4)]),
    ]
    for source, table_rows in tables:
        pq.write_table(
            create_arrow_table(source.schema, table_rows), source.path(str(output_dir))
        )
    return str(output_dir)
