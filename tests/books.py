"""Builders for small test datasets. All names, figures and data quality issues are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cashtide.functions.dates import to_serial
from cashtide.schemas import (
    BILLING_KEY,
    LEDGER,
    MAPPING,
    TABLE_SCHEMAS,
    Feed,
    plan_feed,
)

CUTOFF = date(2024, 7, 28)
EDGE_CASE_SEED = 1

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file, filling missing columns with nulls."""
    columns = (column.split() for column in TABLE_SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_books(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables and return their directory. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_invoice(
    ref_nbr: str | None,
    issued: str,
    amount: float = 10,
    paid: str | None = None,
    **overrides: object,
) -> dict:
    """Build a ledger row for customer acme, due in 30 days and open unless ``paid`` is set."""
    doc_serial = to_serial(date.fromisoformat(issued))
    collection_serial = to_serial(date.fromisoformat(paid)) if paid else None
    return {
        "ref_nbr": ref_nbr,
        "company": "north",
        "company_id": "n1",
        "cust_id": "c1",
        "customer_name": "acme",
        "doc_serial": doc_serial,
        "due_serial": doc_serial + 30,
        "collection_serial": collection_serial,
        "amount": Decimal(str(amount)),
        "status": "past" if paid else "present",
        "dso_days": collection_serial - doc_serial if paid else None,
        **overrides,
    }


def update(
    update_id: int,
    posted: str,
    row: dict,
    change_type: str = "upsert",
    received: str | None = None,
) -> dict:
    """Build a change feed record from a ledger row."""
    timestamps = {
        "posted_at": datetime.fromisoformat(posted),
        "received_at": datetime.fromisoformat(received or posted),
    }
    return {"update_id": update_id, "change_type": change_type, **timestamps, **row}


def make_export_rows(file_name: str, *lines: str) -> list[dict]:
    """Build the ``export_lines`` rows for one CSV export."""
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "raw_bytes": line.encode("latin-1"),
        }
        for line_no, line in enumerate(lines, 1)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate input tables with key collisions, ties, nulls and extreme values."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    IDS = [f"c{n}" for n in range(1, 25)]
    ODD_IDS = [
        None,
        "C1",
        " c1",
        "Not Available",
        "not available",
        "",
        "tbd-1",
        "nan",
        "007",
        "é9",
        "\U0001d538",
    ]
    NAMES = [
        "Alder Mill",
        "Birch & Co",
        "Cedar, Inc.",
        'The "Elm" Shop',
        "Fjørd Café",
        "Gum\\Tree",
        "Hazel",
        "Ivy",
    ]
    ODD_NAMES = [None, "ALDER MILL", "Alder Mill ", "Aldr Mil", "Not Available"]
    ODD_NAMES += ["", "two\nlines", "NaN", "\U0001d538vy"]
    ODD_SERIALS = [
        None,
        float("nan"),
        float("inf"),
        0.0,
        2958465.0,
        -1e300,
        45501.0,
        45381.99,
        45380.0,
        47000.5,
    ]

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        ledger = self.with_copies([self.ledger_row() for _ in range(1500)])
        plan = self.with_copies([self.plan_row() for _ in range(120)])
        mapping = self.with_copies(
            [self.mapping_row(self.random.choice(plan)) for _ in range(150)]
        )
        closure_dates = [
            date(2024, 8, 1) + timedelta(self.random.randrange(120)) for _ in range(45)
        ]
        org_mapping = [
            {
                **row,
                **{
                    key: row[key] and row[key].upper()
                    for key in ("cust_id", "customer_name")
                },
            }
            for row in self.random.sample(ledger, 40)
        ]
        plan_cutoffs = [date(2023, 11, 26), date(2024, 2, 11), date(2024, 5, 31)]
        return {
            "invoice_ledger": ledger,
            "revenue_plan": plan,
            "plan_history": [
                row | {"plan_cutoff": cutoff}
                for i, cutoff in enumerate(plan_cutoffs)
                for row in plan[i::2]
            ],
            "customer_mapping": mapping,
            "org_mapping": [*org_mapping, {"company": "Nobody's"}],
            "closure_days": [
                {"closure_date": day}
                for day in [*closure_dates, None, date(2031, 1, 3), date(2028, 12, 29)]
            ],
            "ledger_updates": self.with_copies(
                [self.update_row(update_id) for update_id in range(500)]
            ),
            "export_lines": self.export_lines(
                {LEDGER: ledger[:600], plan_feed(): plan, MAPPING: mapping}
            ),
        }

    def mostly(self, default: object, edge_cases: list, odds: float = 0.12) -> object:
        return (
            self.random.choice(edge_cases) if self.random.random() < odds else default
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.random.choices(rows, k=len(rows) // 10) + [rows[0]] * 5
        )
        return self.random.sample(with_duplicates, len(with_duplicates))

    def amount(self) -> Decimal | None:
        base_amount = (
            Decimal(
                self.random.choice([10000, 25050, self.random.randrange(1, 500000)])
            )
            / 100
        )
        return self.mostly(
            base_amount,
            [
                None,
                Decimal(0),
                -base_amount,
                -3 * base_amount,
                Decimal("0.01"),
                Decimal("9" * 14 + ".99"),
            ],
        )

    def customer(self) -> dict:
        index = self.mostly(self.random.randrange(len(self.IDS)), [0], odds=0.3)
        name = f"{self.NAMES[index % len(self.NAMES)]}{' II' * (index // 12)}"
        is_clean = index > 12
        return {
            "cust_id": (
                self.IDS[index]
                if is_clean
                else self.mostly(self.IDS[index], self.ODD_IDS)
            ),
            "customer_name": (
                name if is_clean else self.mostly(name, self.ODD_NAMES, odds=0.05)
            ),
        }

    def ledger_row(self, last_serial: int = 45513, days: int = 330) -> dict:
        doc_serial = (
            last_serial - self.random.randrange(days) + self.random.choice([0, 0, 0.75])
        )
        delay = self.random.choice(
            [10, 24, 30, 38, 45, self.random.randrange(-20, 130)]
        )
        is_paid = self.random.random() < 0.7
        edge_case_delays = [
            None,
            float("nan"),
            float("-inf"),
            100001.0,
            -0.0,
            delay + 0.5,
            delay + 0.1,
            700.0,
        ]
        return {
            "ref_nbr": self.mostly(
                f"R{self.random.randrange(900)}",
                [None, "hot", "hot", "", "r1"],
                odds=0.2,
            ),
            "company": self.mostly(
                self.random.choice(["North", "North", "Süd"]),
                [None, "NORTH", "Not Available"],
            ),
            "company_id": self.mostly(
                self.random.choice(["n1", "n2", "s1"]), [None, "x9"]
            ),
            **self.customer(),
            "bu_leader": self.mostly(
                "Kim", [None, "kim", "Noor", "Not Available"], odds=0.3
            ),
            "collection_agent": self.mostly("Ash", [None, "ASH", "Rémy"], odds=0.4),
            "doc_serial": self.mostly(doc_serial, self.ODD_SERIALS[:-1], odds=0.06),
            "due_serial": self.mostly(
                doc_serial + self.random.choice([0, 30, 30, 60, -5]), self.ODD_SERIALS
            ),
            "collection_serial": self.mostly(
                doc_serial + delay if is_paid else None, self.ODD_SERIALS
            ),
            "amount": self.amount(),
            "status": self.mostly(
                "past" if is_paid else "present",
                [None, "PAST", "present ", "disputed"],
                0.05,
            ),
            "dso_days": self.mostly(
                float(delay) if is_paid else None, edge_case_delays, odds=0.2
            ),
        }

    def plan_row(self) -> dict:
        return {
            "bfc": self.mostly("B1", [None, "b1"], odds=0.3),
            "sfc": self.mostly("S1", [None, ""]),
            "billing_customer_id": self.mostly(
                f"b{self.random.randrange(6)}", [None, "nan", "B1"]
            ),
            "unique_id": self.mostly(f"u{self.random.randrange(4)}", [None, "NaN"]),
            "customer_name1": self.mostly(
                self.customer()["customer_name"], [*self.ODD_NAMES, "Zed", "I"], 0.3
            ),
            **{f"fcst_{month}": self.amount() for month in range(4)},
        }

    def mapping_row(self, plan_row: dict) -> dict:
        customer = self.customer()
        ext_ref = self.mostly(
            customer["cust_id"], [*self.ODD_IDS, "TBD", "unknown"], odds=0.25
        )
        return {
            **{key: plan_row[key] for key in BILLING_KEY},
            **customer,
            "ext_ref": ext_ref,
        }

    def update_row(self, update_id: int) -> dict:
        posted_at = datetime(2024, 7, 25) + timedelta(
            hours=12 * self.random.randrange(290)
        )
        lag_seconds = self.random.choice(
            [0, 1.5, -0.25, 86400, 86400.000001, 9 * 86400]
        )
        return {
            "update_id": update_id,
            "posted_at": posted_at,
            "received_at": posted_at + timedelta(seconds=lag_seconds),
            "change_type": self.mostly(
                "upsert", ["delete", "delete", "UPSERT", "merge"], odds=0.2
            ),
            **self.ledger_row(to_serial(posted_at.date()) + 3, days=130),
        }

    def export_lines(self, feeds: dict[Feed, list[dict]]) -> list[dict]:
        lines = (
            make_export_rows("ledger/blank.csv", "", "\r")
            + make_export_rows("notes", "a,b", "1,2")
            + make_export_rows("plans/x.csv", "a", "1")
        )
        for feed, rows in feeds.items():
            columns = [(field.header, field.name) for field in feed.fields]
            extra_columns = [
                ("Memo", "customer_name"),
                ("Memo", "status"),
                ("week", "status"),
                ("", "sfc"),
                ("a.b`c", "bfc"),
            ]
            layouts = {
                "plain": columns,
                "shuffled": self.random.sample(
                    columns + extra_columns, len(columns + extra_columns)
                ),
                "quoted": columns[::-1],
                "short": columns[1:],
                "doubled": columns + columns[:1],
            }
            for i, (name, layout) in enumerate(layouts.items()):
                file_rows = rows[i::3] if i < 3 else rows[:3]
                lines += make_export_rows(
                    f"{feed.name}/{name}.csv",
                    *self.csv_lines(layout, file_rows, quote_all=name == "quoted"),
                )
        return self.random.sample(lines, len(lines))

    def csv_lines(
        self, layout: list[tuple[str, str]], rows: list[dict], quote_all: bool
    ) -> list[str]:
        def format_field(value: object) -> str:
            text = (
                self.random.choice(["", "NULL", "#N/A"])
                if value is None
                else str(value)
            )
            if isinstance(value, Decimal):
                text = self.mostly(
                    text,
                    [
                        "#VALUE!",
                        "1,250.00",
                        "(3.40)",
                        "2.345",
                        "-2.345",
                        "7.",
                        " 7",
                        "7\r",
                        "1e3",
                    ],
                )
            text = (
                text.replace("\n", " ").encode("latin-1", "replace").decode("latin-1")
            )
            return (
                '"' + text.replace('"', '""') + '"'
                if quote_all or "," in text or '"' in text
                else text
            )

        header = ",".join(format_field(name) for name, _ in layout)
        lines = ["", header] if quote_all else [header]
        for row in rows:
            line = ",".join(format_field(row.get(column)) for _, column in layout)
            lines.append(
                self.mostly(
                    line,
                    ["", header, line + ",", line + '"', line[: len(line) // 2]],
                    odds=0.05,
                )
            )
        return [line + "\r" * quote_all for line in lines]
