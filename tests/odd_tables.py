"""Small raw tables with many ties, nulls, duplicates, hot keys and boundary values.

All data is synthetic, including the malformed amounts and export lines.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from factmill.operators.intervals import OPEN_END

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_UTC = dt.timezone.utc

_DAYS = [dt.date.fromisoformat(day) for day in """
        2019-12-31 2020-01-01 2020-01-02 2020-01-08 2020-01-15 2020-01-16 2020-01-31 2020-02-29
        2020-03-31 2020-04-01 2020-05-31 2020-06-01 2020-06-30 2020-07-01 2020-08-14 2020-08-15
        2020-09-30 2020-10-01 2020-11-15 2020-11-30 2020-12-01 2020-12-31 2021-01-01
    """.split()]
_EXTREME_DAYS = [
    None,
    dt.date.min,
    dt.date(1900, 1, 1),
    dt.date(2100, 1, 1),
    dt.date.max,
]
_SECONDS_OF_DAY = [
    0,
    0,
    1,
    60,
    120,
    121,
    180,
    240,
    1860,
    1861,
    3600,
    3601,
    86_280,
    86_340,
    86_399,
]
_EXTREME_EPOCHS = [None, 0, -1, 1_600_000_000_000, 2**63 - 1, -(2**63)]
_DURATIONS = [11, 59, 60, 60, 60, 120, 599, 600, 3600]
_EXTREME_DURATIONS = [None, -1, -(2**31), 0, 10, 200_000, 2**31 - 1]
_CUSTOMERS = [
    *["hot"] * 9,
    *(" hot ", "HOT", "c1", "c1", "c2", "c1\t", "", "  ", "ｚ", "\U0001d433", None),
]
_AGENTS = ["bot"] * 7 + [" BOT", "ann", "Ann ", "RENÉ", "rené", "", None]
_CATEGORIES = ["gold", "gold", "GOLD", "unknown", "", None, None]
_PRODUCTS = ["FIBRE-100"] * 3 + [
    "fibre-100",
    "Mobile 5G",
    "TV+Sport",
    "Roam (World)",
    "",
    None,
]
_AMOUNTS = [
    *(
        "15",
        "15.00",
        "+15",
        " 7 ",
        "1e2",
        "1E-3",
        ".75",
        "60.",
        "9999999999",
        "5e-11",
        "4e-11",
    ),
    *(
        "0",
        "-3",
        "1e10",
        "1e400",
        "n/a",
        "12,50",
        "NaN",
        "",
        ".",
        "1d",
        "7\n",
        "\t7",
        "٧",
        None,
    ),
]
_MENU_PATHS = [
    "a>b>c>b>d",
    "a>a>a",
    ">>a>>b>",
    "a>b>a>c>b",
    "a> a>A",
    "",
    ">",
    "a>b>" * 2000,
    None,
]
_TAGS = [
    ["Bill", " bill", "bill"],
    ["É", "é", None],
    ["", " "],
    ["tv", "bill"],
    [],
    None,
]
_MALFORMED_LINES = [
    "",
    "call|started|seconds|customer|agent",
    "|2020-03-08 17:05:09|60|c1|ann",
    "x|2020-02-30 17:05:09|60|c1|ann",
    "x|2020-03-08 24:00:00|60|c1|ann",
    "x|2020-03-08 17:05:60|60|c1|ann",
    "x|2020-3-8 17:05:09|60|c1|ann",
    "x|2020-03-08T17:05:09|60|c1|ann",
    "x|2020-03-08 17:05:09|+60|c1|ann",
    "x|2020-03-08 17:05:09|1234567890|c1|ann",
    "x|2020-03-08 17:05:09|60|c1",
    'x|2020-03-08 17:05:09|60|"c|1"|ann',
    "y1|2020-03-08 17:05:09|000000060||\r\ny2|2020-03-08 17:05:09|999999999|c1|ann\rjunk\nmore",
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    tables = _EdgeCaseTableGenerator(seed).all()
    # Add a call whose correction arrives months late, which random data is unlikely to produce.
    call = {
        "call_id": "late",
        "call_start_epoch": 1_592_000_000,
        "customer_id": "",
        "agent_id": "",
    }
    versions = [
        call
        | {
            "call_duration": 10 * month,
            "loaded_at": dt.datetime(2020, month, 20, tzinfo=_UTC),
        }
        for month in (6, 9)
    ]
    calls = tables["calltable"]
    tables["calltable"] = pa.concat_tables(
        [calls, pa.Table.from_pylist(versions, calls.schema)]
    )
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")


def write_skewed_tables(data_dir: Path, seed: int = 1) -> None:
    """Write the edge-case tables with added key skew.

    One agent and customer pair gets thousands of overlapping calls around midnight.
    """
    rng = random.Random(seed)
    tables = _EdgeCaseTableGenerator(seed).all()
    midnight = dt.datetime(2020, 3, 3, tzinfo=_UTC)
    base_epoch = int(midnight.timestamp())
    hot_key = {"customer_id": "hot", "agent_id": "bot"}
    spans = [
        (base_epoch + rng.randrange(-300, 100, 7), rng.randrange(11, 400, 9))
        for _ in range(2000)
    ]
    spans += [(base_epoch + 2000, 20)] * 400
    skewed_rows = {
        "calltable": [
            {
                "call_id": f"x{n * 7919 % 10_000}",
                "call_start_epoch": start,
                "call_duration": duration,
            }
            for n, (start, duration) in enumerate(spans)
        ],
        "calldispositions": [
            {"disposition_epoch": base_epoch + offset, "disp_code": rng.choice("kma")}
            for offset in (*rng.sample(range(-500, 700), 200), *range(1850, 2200))
        ],
    }
    for name, table in tables.items():
        new_rows = [
            row | hot_key | {"loaded_at": midnight} for row in skewed_rows.get(name, ())
        ]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(new_rows, table.schema)]
        )
        pq.write_table(combined, data_dir / f"{name}.parquet")


class _EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def all(self) -> dict[str, pa.Table]:
        customer = (pa.string(), _CUSTOMERS)
        agent = (pa.string(), _AGENTS)
        day = (pa.date32(), self.day)
        epoch = (pa.int64(), self.epoch)
        end_day = (
            pa.date32(),
            lambda: self.pick([self.day(), self.day(), None, OPEN_END]),
        )
        call_id = (pa.string(), self.call_id)
        loaded_at = (_TIMESTAMP_TYPE, self.instant)
        scores = [None, float("nan"), float("inf"), 1e30, 0.1, 2.675, -0.005, 1.5]
        return {
            "calltable": self.rows(
                700,
                call_id=call_id,
                call_start_epoch=epoch,
                call_duration=(
                    pa.int32(),
                    lambda: self.mostly(_DURATIONS, _EXTREME_DURATIONS),
                ),
                customer_id=customer,
                agent_id=agent,
                loaded_at=loaded_at,
            ),
            "calldispositions": self.rows(
                700,
                disposition_epoch=epoch,
                customer_id=customer,
                agent_id=agent,
                disp_code=(pa.string(), [*"kkmmaa", " K ", "x", "", None]),
                loaded_at=loaded_at,
            ),
            "outcomes": self.rows(
                300,
                outcome_date=day,
                customer_id=customer,
                outcome_code=(pa.string(), _AMOUNTS),
                loaded_at=loaded_at,
            ),
            "crm": self.rows(
                120,
                data_date=day,
                customer_id=customer,
                customer_cat_attrib=(pa.string(), _CATEGORIES),
                customer_num_attrib=(
                    pa.decimal128(38, 10),
                    [
                        None,
                        None,
                        Decimal(-5),
                        Decimal("0.0000000001"),
                        Decimal("9" * 28),
                    ],
                ),
                loaded_at=loaded_at,
            ),
            "product_ownership": self.rows(
                120,
                customer_id=customer,
                product_id=(pa.string(), _PRODUCTS),
                subscription_date=day,
                deactivation_date=end_day,
                loaded_at=loaded_at,
            ),
            "agent_roster": self.rows(
                30,
                agent_id=agent,
                team_id=(pa.string(), ["north", "south", "", None]),
                site=(pa.string(), ["x", "y", None]),
                valid_from=day,
                valid_to=end_day,
            ),
            "call_recordings": self.numbered(
                "recording_id",
                150,
                call_id=call_id,
                recorded_at=(
                    _TIMESTAMP_TYPE,
                    lambda: self.mostly([self.instant(micros=123_456)], [None]),
                ),
                has_consent=(pa.bool_(), [True, False, None]),
                channels=(pa.int8(), [1, -128, None]),
                hold_count=(pa.int16(), [0, 32_767, None]),
                silence_ratio=(pa.float32(), scores),
                quality_score=(pa.float64(), scores),
                checksum=(pa.binary(), [b"", b"\x00\xab", None]),
                tags=(pa.list_(pa.string()), _TAGS),
                media=(
                    pa.struct({"codec": pa.string(), "kbps": pa.int32()}),
                    [
                        None,
                        {"codec": None, "kbps": None},
                        {"codec": "opus", "kbps": 16},
                    ],
                ),
                menu_path=(pa.string(), _MENU_PATHS),
            ),
            "dialer_lines": self.numbered(
                "line_id", 200, line_text=(pa.string(), self.line)
            ),
            "campaigns": self.numbered(
                "campaign_id",
                14,
                campaign_name=(pa.string(), ["spring", "autumn", None]),
                start_date=day,
                end_date=day,
                priority=(pa.int32(), [1, 1, 2, -1, None]),
            ),
            "events": self.rows(
                400,
                event_id=(pa.int64(), range(300)),
                ts=(pa.timestamp("us"), lambda: self.mostly([self.instant()], [None])),
                user_id=(pa.int64(), [1, 1, 1, 2, 3, None]),
                event_type=(
                    pa.string(),
                    ["click", "purchase"] * 3 + ["Click", "view", None],
                ),
                value=(pa.float64(), scores),
            ),
        }

    def rows(self, num_rows: int, **column_specs) -> pa.Table:
        """Generate random rows and append duplicates of the first 10%."""
        table = self.columns(num_rows, column_specs)
        return pa.concat_tables([table, table.slice(0, num_rows // 10)])

    def numbered(self, id_column: str, num_rows: int, **column_specs) -> pa.Table:
        return self.columns(num_rows, column_specs).add_column(
            0, id_column, pa.array(range(num_rows))
        )

    def columns(self, num_rows: int, column_specs: dict) -> pa.Table:
        def sample(source) -> list:
            return [
                source() if callable(source) else self.pick(source)
                for _ in range(num_rows)
            ]

        return pa.table(
            {
                name: pa.array(sample(source), dtype)
                for name, (dtype, source) in column_specs.items()
            }
        )

    def mostly(self, common_values, rare_values):
        return self.pick(rare_values if self.random.random() < 0.07 else common_values)

    def call_id(self) -> str | None:
        return self.mostly([f"k{self.random.randrange(900)}"], [None, "", "K1", "k1 "])

    def day(self) -> dt.date | None:
        return self.mostly(_DAYS, _EXTREME_DAYS)

    def instant(self, micros: int = 0) -> dt.datetime:
        midnight = dt.datetime.combine(self.pick(_DAYS), dt.time(), _UTC)
        return midnight + dt.timedelta(
            seconds=self.pick(_SECONDS_OF_DAY), microseconds=micros
        )

    def epoch(self) -> int | None:
        return self.mostly([int(self.instant().timestamp())], _EXTREME_EPOCHS)

    def line(self) -> str:
        if self.random.random() < 0.3:
            return self.pick(_MALFORMED_LINES)
        start = f"{self.instant():%Y-%m-%d %H:%M:%S}"
        seconds = str(self.pick([10, *_DURATIONS]))
        fields = (
            self.call_id(),
            start,
            seconds,
            self.pick(_CUSTOMERS),
            self.pick(_AGENTS),
        )
        return "|".join(field or "" for field in fields)
