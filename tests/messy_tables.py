"""Generate small random tables covering the edge cases the schemas allow.

All data is synthetic, including the corrupted export lines. Any column can be null, one customer is a hot key with
a third of the rows, and timestamps are sampled from a coarse grid so that ties and exact boundary values are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from leadledger.sources.formats import FORMATS
from leadledger.sources.schemas import EVENT_FEEDS, RATE_CARDS
from tests.support import write_tables

GUEST = "guest"
CUSTOMERS = ["", "é", *(f"c{i}" for i in range(60))]
PARTNERS = [
    "7_",
    "7_1",
    "23_9007199254740993",
    "212_a_b",
    "655",
    "_5",
    "023_1",
    '9_"x" 1.5',
    " 8_ü ",
    "31_2",
]
COUNTRIES = ["mx", "mx", "mx", "co", "co", "ph", "pe", "MX", "mx "]
SOURCES = ["CPA", "CPA", "CPA", "CPA", "google", "tiktok", "organic", "cpa", ""]

# Cover both New York DST transitions, the boundaries of a quarter and two months, and dates 7 and 30 days apart.
DAYS = [
    date.fromisoformat(f"2025-{day}")
    for day in "01-05 02-07 03-08 03-09 03-10 03-31 04-01 04-08 06-30 07-01 11-01 11-02 12-01 12-02".split()
]
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0.25, 30, 60, 1860, 3660.5, 5400, 9000, 11400, 86399)
]

LINE_CORRUPTIONS = [
    lambda line: line + ";",
    lambda line: line[: len(line) // 2],
    lambda line: line.replace("2025", "25"),
    lambda line: line.replace("-03-", "-13-"),
    lambda line: line.replace(".", ","),
    lambda line: " " + line,
    lambda line: "9" * 20 + line,
    lambda line: "  ",
]


class _RandomDataGenerator(random.Random):
    def time(self) -> datetime:
        return datetime.combine(self.choice(DAYS), datetime.min.time()) + self.choice(
            TIME_OFFSETS
        )

    def customer(self) -> str:
        return GUEST if self.random() < 1 / 3 else self.choice(CUSTOMERS)

    def amount(self) -> str:
        return self.choice(
            ["0", "-2.5", "999", "0.00000001", "10", f"{self.uniform(0, 90):.4f}"]
        )

    def version(self) -> str:
        return self.choice(
            [f"{self.time():%Y-%m-%d %H:%M:%S}"] * 8 + ["2025-02-30 00:00:00", "soon"]
        )

    def record_id(self) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(150)

    def table(
        self, num_rows: int, make_row, filled: tuple[str, ...] = ()
    ) -> list[dict]:
        """Generate rows with random nulls in all but the `filled` columns, then duplicate 10% of them."""
        rows = [make_row(row_index) for row_index in range(num_rows)]
        rows_with_nulls = [
            {
                key: row[key] if key in filled or self.random() > 0.05 else None
                for key in row
            }
            for row in rows
        ]
        return rows_with_nulls + self.sample(rows_with_nulls, num_rows // 10)

    def in_arrival_order(self, rows: list[dict]) -> list[dict]:
        """Assign `seq` in approximate event-time order, with late arrivals and large gaps, then shuffle the rows."""

        def sample_arrival_time(row: dict) -> datetime:
            return (row["created_at"] or self.time()) + timedelta(
                hours=self.choice([0, 0, 0, 1, 30, 900])
            )

        seq, sequenced_rows = -5, []
        for row in sorted(rows, key=sample_arrival_time):
            seq += self.choice([1, 1, 100, 70_000, 2**34])
            sequenced_rows.append(row | {"seq": seq})
        self.shuffle(sequenced_rows)
        return sequenced_rows


def _generate_typed_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def make_touch(_: int) -> dict:
        customer = rng.customer()
        base_lead_id = 1000 if customer == GUEST else CUSTOMERS.index(customer)
        return {
            "lead_id": base_lead_id + (rng.random() < 0.1),
            "crm_id": customer,
            "utm_source": rng.choice(SOURCES),
            "utm_campaign": rng.choice(["spring", "NA"]),
            "utm_term": rng.choice(["loan", "préstamo"]),
            "action": rng.choice(
                [
                    "registration",
                    "registration",
                    "login",
                    "click_offer",
                    "click_offer",
                    "Login",
                ]
            ),
            "created_at": rng.time(),
            "affid": rng.choice([None, rng.choice(PARTNERS)]),
            "country": rng.choice(COUNTRIES),
        }

    def make_burst_click(row_index: int) -> dict:
        around_midnight = datetime(2025, 3, 10) + timedelta(
            seconds=rng.randrange(-60, 61, 10)
        )
        click = make_touch(row_index) | {
            "action": "click_offer",
            "created_at": around_midnight,
        }
        return click | {"crm_id": rng.choice([GUEST, "c1"])}

    def make_message(row_index: int) -> dict:
        return {
            "id": row_index,
            "subid": rng.choice([rng.customer()] * 9 + ["stranger"]),
            "scenario_name": rng.choice(["hello", "nudge"]),
            "action": rng.choice(["email", "email", "sms", "sms", "push", "SMS"]),
            "postback_status": rng.choice(["delivrd", "delivrd", "expired"]),
            "date": rng.choice(DAYS),
        }

    def make_conversion(_: int) -> dict:
        return {
            "conversion_id": rng.record_id(),
            "created_at": rng.time(),
            "updated_at": rng.version(),
            "status": rng.choice(["sale"] * 5 + ["lead", "rejected"]),
            "sub_id_4": rng.choice(
                [
                    "CPA",
                    "CPA",
                    "CPA",
                    "email",
                    "sms",
                    "push",
                    "trafficback",
                    "push-pwa",
                    "banner",
                ]
            ),
            "sub_id_5": rng.choice([*PARTNERS, "999_"]),
            "sub_id_7": rng.choice([GUEST] * 20 + CUSTOMERS[:40] + ["stranger"]),
            "ts": rng.choice(["Broker MX"] * 5 + ["Broker CO", "broker mx"]),
            "campaign_group": rng.choice(
                ["Finance MX"] * 4 + ["Broker MX", "Finance CO", "Other"]
            ),
            "country": rng.choice([*COUNTRIES, "vn"]),
            "revenue": rng.amount(),
        }

    def make_payout(_: int) -> dict:
        return {
            "id": rng.record_id(),
            "created_at": rng.time(),
            "updated_at": rng.version(),
            "status": rng.choice([1, 1, 1, 2, 3]),
            "country": rng.choice(COUNTRIES),
            "revenue": rng.choice(["10", "10", rng.amount()]),
            "network_id": rng.choice(["7", "23"]),
            "affiliates_params5": rng.choice(
                ["1.0", "1.0.0", "100", "9007199254740993.0", None]
            ),
            "partner_full_id": rng.choice([*PARTNERS, "999_"]),
        }

    def make_ad_event(_: int) -> dict:
        return {
            "date": rng.choice(DAYS),
            "country": rng.choice(COUNTRIES),
            "aff_id": rng.choice([*PARTNERS, "(not set)", "(other)"]),
            "event_name": rng.choice(["ad_impression", "ad_impression", "purchase"]),
            "total_revenue": rng.amount(),
        }

    def make_validity_period() -> dict:
        start = rng.randrange(len(DAYS))
        end = min(start + rng.randrange(-1, 8), len(DAYS) - 1)
        return {"dt_from": DAYS[start], "dt_to": rng.choice([DAYS[end]] * 4 + [None])}

    def make_fx_rate(_: int) -> dict:
        return {
            "rate_date": rng.choice(DAYS[4:]),
            "uah_per_usd": rng.choice(["0", "-1", "40.5", "42.25", "39"]),
        }

    def make_price() -> str:
        return f"{rng.uniform(0, 1):.7f}"

    return {
        "touches": rng.in_arrival_order(
            rng.table(900, make_touch) + rng.table(50, make_burst_click)
        ),
        "messages": rng.table(600, make_message, filled=("id",)),
        "conversions": rng.in_arrival_order(rng.table(600, make_conversion)),
        "payouts": rng.in_arrival_order(rng.table(400, make_payout, filled=("id",))),
        "ad_events": rng.table(200, make_ad_event),
        "email_rates": rng.table(
            10, lambda _: make_validity_period() | {"cost_usd": make_price()}
        ),
        "sms_rates": rng.table(
            20,
            lambda _: make_validity_period()
            | {"country": rng.choice(["mx", "co"]), "cost_uah": make_price()},
        ),
        "fx_rates": rng.table(12, make_fx_rate, filled=("rate_date",)),
    }


def _generate_export_lines(
    rng: _RandomDataGenerator, tables: dict[str, list[dict]]
) -> list[dict]:
    """Serialize each table as interleaved lines of two export files, corrupting about 10% of the data lines."""
    lines = [
        {"feed": "notes", "file_name": "notes.csv", "line_no": 2, "line": "not a feed"}
    ]
    for feed, rows in tables.items():
        feed_format = FORMATS[feed]
        line_counts = dict.fromkeys(
            [f"{feed} export (10).csv", f"_{feed} 100%+ [2].csv"], 1
        )
        lines += [
            {
                "feed": feed,
                "file_name": file_name,
                "line_no": 1,
                "line": feed_format.header,
            }
            for file_name in line_counts
        ]
        for row in rows:
            line = ";".join(
                _format_export_value(row.get(field.name), feed_format.day_first)
                for field in feed_format.fields
            )
            file_name = rng.choice(list(line_counts))
            line_counts[file_name] += 1
            output_line = (
                rng.choice(LINE_CORRUPTIONS)(line) if rng.random() < 0.1 else line
            )
            lines.append(
                {
                    "feed": feed,
                    "file_name": file_name,
                    "line_no": line_counts[file_name],
                    "line": output_line,
                }
            )
    return lines


def _format_export_value(value: object, day_first: bool) -> str:
    if not isinstance(value, date):
        return "" if value is None else str(value)
    date_str = f"{value.day}-{value:%m-%Y}" if day_first else f"{value:%Y-%m-%d}"
    return f"{date_str} {value:%H:%M:%S}" if isinstance(value, datetime) else date_str


def write_messy_tables(data_dir: Path, seed: int) -> str:
    rng = _RandomDataGenerator(seed)
    tables = _generate_typed_tables(rng)
    return write_tables(
        data_dir,
        **tables,
        feed_lines=_generate_export_lines(
            rng, {feed: tables[feed] for feed in EVENT_FEEDS}
        ),
        card_lines=_generate_export_lines(
            rng, {rate_card: tables[rate_card] for rate_card in RATE_CARDS}
        ),
    )
