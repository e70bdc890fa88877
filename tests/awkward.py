"""Generate a random extract of edge cases. All values, including malformed ones, are synthetic.

Timestamps cluster on a few days around the snapshot time, a leap day and a daylight-saving gap, so
ties and boundary values are common. Foreign keys are skewed, with one hot key holding over a third
of the rows, and some are orphaned.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from aerotally.sources.schema import TABLES, Field

AIRPORT_POSITIONS = {
    "HUB": (48.1, 11.5),
    "TWN": (48.1, 11.5),
    "EQA": (0.0, 100.0),
    "EQB": (0.0, 179.5),
    "DLN": (12.0, -179.5),
    "POL": (90.0, 0.0),
    "STH": (-33.9, 18.4),
    "BAD": (95.0, 0.0),
    "OFF": (20.0, 20.0),
}
AIRPORT_CODES = ["HUB", "TWN", "EQA", "EQB", "DLN", "POL", "STH", "BAD", "XXX"]
PLANES = ["N1", "N2", "N3", "N4", "N5", "GHOST"]
DAYS = [
    date.fromisoformat(day)
    for day in (
        "2023-02-28 2023-03-01 2023-06-01 2023-12-31 2024-01-01 2024-02-28 2024-02-29 "
        "2024-03-10 2024-03-27 2024-05-31 2024-06-01 2024-06-02 2024-06-05"
    ).split()
]
NAMES = ["Ada", "ADA ", " Ada", "Zoé", "ZOÉ", "Zoé", "𠃆𠂪", "NULL", ""]
BIRTHDAYS = [
    "1980-01-01",
    "2004-02-29",
    "2014-03-01",
    "1900-01-01",
    "2024-03-10",
    "2049-01-01",
]
AMOUNTS = ["10", "10", "12.5", "0", "-7.0001", "2", "31", "400", "999999999999999.9999"]
JOBS = ["F", "M", "m ", "f", None, None]

# (valid, invalid) raw values for each column type.
RAW_VALUES = {
    "text": (["Ada", "", "NULL", " padded ", "𠃆" * 10], ["x" * 3000, "𠃆" * 128]),
    "email": (
        ["Ada@Mail.Test ", "a b@@c.de", "a@b\n.cd"],
        ["a@b.de", "@bc.de", "a@bc.d ", ""],
    ),
    "bit": (["0", " 1 "], ["2", "true", "01", ""]),
    "tiny": (["1", "+2", "003 "], ["0", "6", "255", "256", "-1", "1.0"]),
    "small": (["7", "-32768", "32767"], ["32768", "1e3", "٣"]),
    "int": (["0", "-4", "2147483647"], ["2147483648", "1\n", "\t1", "NULL"]),
    "big": (
        ["5", "-9223372036854775808", "0" * 40 + "9"],
        ["9223372036854775808", "+", "1 2"],
    ),
    "money": (
        ["1", " -0.5", "+999999999999999.9999"],
        ["1.", ".5", "1.00001", "1" * 16],
    ),
    "latitude": (
        ["45.123456789012345678", "60", "+33.5 "],
        ["90.1", "-91", "NaN", "1e1"],
    ),
    "longitude": (["30", "400.5", "60.25"], ["Infinity", "1,5", "1d"]),
    "date": (
        ["20240229", "2004-6-8", " 0001-01-01"],
        ["20230229", "00000101", "2024-06", "1-1-1"],
    ),
    "time": (
        ["20240310 02:30:00", "20231231 23:59:59", "2024-1-2", "99991231"],
        [
            "20240101 24:00:00",
            "20240101 23:59:60",
            "2024-01-01 10:00:00",
            "20240101  10:00:00",
        ],
    ),
}
STORED_ROW_COUNTS = {
    "customer_accounts": 40,
    "reservations": 60,
    "flights": 260,
    "service_requests": 70,
    "employees": 20,
    "maintenance_workers": 20,
    "part_vendors": 0,
    "spares": 30,
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows for every table in an extract, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "airports": [
            {"iata_code": code, "lat": lat, "lon": lon}
            for code, (lat, lon) in AIRPORT_POSITIONS.items()
        ],
        "planes": [generator.plane(code) for code in [*PLANES[:-1], "IDLE"]],
        "customer_accounts": generator.numbered(
            generator.account, STORED_ROW_COUNTS["customer_accounts"]
        ),
        "reservations": generator.numbered(
            generator.reservation, STORED_ROW_COUNTS["reservations"]
        ),
        "flights": generator.numbered(generator.flight, STORED_ROW_COUNTS["flights"]),
        "tickets": generator.redelivered(generator.numbered(generator.ticket, 900)),
        "flight_crew": generator.redelivered(generator.crew()),
        "service_requests": generator.numbered(
            generator.request, STORED_ROW_COUNTS["service_requests"]
        ),
        "part_orders": generator.redelivered(generator.numbered(generator.order, 400)),
        "employee_changes": generator.redelivered(
            generator.numbered(generator.change, 150)
        ),
        "maintenance_workers": [
            {"employee_id": employee_id, "maintenance_level": 4}
            for employee_id in (1, 4, 7, 9, 22, 99)
        ],
        "load_lines": generator.load_lines(),
    }


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.stock_numbers = itertools.count(1)

    def skewed(self, choices: Sequence):
        return choices[0] if self.random() < 0.35 else self.choice(choices)

    def key_of(self, table: str) -> int:
        return self.skewed(range(1, STORED_ROW_COUNTS[table] + 4))

    def moment(self) -> datetime:
        minute = self.choice([0, 150, 720, 720, *range(0, 1440, 45)])
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 0, 0, 1, 59_000_000]))
        day_start = datetime.combine(self.choice(DAYS), datetime.min.time())
        return day_start + timedelta(minutes=minute) + jitter

    def numbered(self, make_row, count: int) -> list[dict]:
        return self.sample([make_row(row_id) for row_id in range(1, count + 1)], count)

    def redelivered(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def plane(self, code: str) -> dict:
        return {
            "registration_number": code,
            "manufacturer": self.choice(["Acme", "Élan"]),
            "model": self.choice(["One", "Two"]),
            "capacity": self.choice([0, 1, 2, 3, 100]),
        }

    def account(self, row_id: int) -> dict:
        email = f"user{self.skewed(range(40))}é@mail.test"
        return {
            "customer_id": row_id,
            "email": self.choice([email, email.upper(), f"{email}  ", f" {email}"]),
            "phone_country_code": self.choice([1, 1, 2, None]),
            "phone_subscriber_number": self.choice([None, *range(15)]),
        }

    def reservation(self, row_id: int) -> dict:
        return {"reservation_id": row_id, "customer": self.key_of("customer_accounts")}

    def flight(self, row_id: int) -> dict:
        duration_minutes = self.choice(
            [0, -30, 45, 45, 90, 90, 120, 240, 720, 1440, 5000]
        )
        arrival_time = (
            datetime(1799, 12, 31, 23, 59, 30) if row_id == 5 else self.moment()
        )
        return {
            "flight_number": row_id,
            "plane": self.skewed(PLANES),
            "origin": self.skewed(AIRPORT_CODES),
            "destination": self.skewed(AIRPORT_CODES),
            "departure_dt_tm": arrival_time
            - timedelta(minutes=duration_minutes, seconds=self.skewed([0, 0, 1])),
            "arrival_dt_tm": arrival_time,
            "departure_gate": self.choice(["NULL", None, "7"]),
        }

    def ticket(self, row_id: int) -> dict:
        return {
            "ticket_number": row_id * 70_001,
            "flight": self.key_of("flights"),
            "price": self.choice(AMOUNTS if row_id % 40 == 0 else AMOUNTS[:-1]),
            "f_name": self.skewed(NAMES),
            "birth_dt": self.skewed(BIRTHDAYS),
            "reservation": self.choice([None, self.key_of("reservations")]),
        }

    def crew(self) -> list[dict]:
        pairs = sorted(
            {(self.key_of("employees"), self.key_of("flights")) for _ in range(300)}
        )
        return [
            {"crew_id": c, "flight": f, "pilot": self.random() < 0.5} for c, f in pairs
        ]

    def request(self, row_id: int) -> dict:
        return {
            "service_request_number": row_id,
            "plane": self.skewed(PLANES),
            "priority": self.choice([1, 2, 3, 9]),
            "maintenance_level": 5 - row_id % 3,
            "description": self.choice(["", 'Latch "loose"\nagain', "DUCT  split"]),
            "creation_dt": self.choice(DAYS),
            "resolution_dt": self.choice([None, None, *DAYS]),
        }

    def order(self, row_id: int) -> dict:
        return {
            "order_id": row_id,
            "part_nsn": self.skewed(range(30)),
            "vendor_id": self.randrange(12),
            "service_request": self.key_of("service_requests"),
            "qty": self.choice([1, 1, 1, 3, 7, 0, -3, 2**31 - 1]),
            "total_price": self.choice(AMOUNTS),
        }

    def change(self, row_id: int) -> dict:
        return {
            "change_id": row_id,
            "employee_id": self.skewed(range(1, STORED_ROW_COUNTS["employees"] + 1)),
            "changed_at": self.choice([self.moment(), datetime(2024, 1, 1)]),
            "home_airport": self.choice(["HUB", "HUB", "EQA", "XXX"]),
            "start_dt": self.choice([*DAYS, date(2024, 7, 31)]),
            "job_code": self.choice(JOBS),
        }

    def load_lines(self) -> list[dict]:
        lines = [
            {
                "batch_id": batch_id,
                "target_table": name,
                "field_values": self.values(name, batch_id),
            }
            for name in TABLES
            for batch_id in range(24)
            for _ in range(self.randint(1, 3))
        ]
        lines.append(
            {"batch_id": 0, "target_table": "Tickets", "field_values": ["ignored"]}
        )
        line_ids = self.sample(range(-(2**40), 2**45), len(lines))
        return [
            {"line_id": line_id, **line}
            for line_id, line in zip(line_ids, lines, strict=True)
        ]

    def values(self, table: str, batch_id: int) -> list[str | None]:
        """Generate a line's values. Only every third batch gets errors, so many batches load."""
        error_rate = 0.25 if batch_id % 3 == 0 else 0
        fields = TABLES[table].supplied
        values = [self.value(field, self.random() < error_rate) for field in fields]
        while values and self.random() < 0.3:
            last_field = fields[len(values) - 1]
            if not (last_field.optional or last_field.default or error_rate):
                break
            values.pop()
        return values + [None, "extra"] * (self.random() < error_rate / 2)

    def value(self, field: Field, inject_error: bool) -> str | None:
        if (inject_error or field.optional) and self.random() < 0.25:
            return None
        if field.kind.name == "code":
            parent_codes = {
                "airports": ["hub", "EQA ", "Q1"],
                "planes": ["n1 ", "N2", "Q1"],
            }
            valid_codes = (
                field.allowed
                or parent_codes.get(field.parent)
                or [f"q{self.randrange(60)} ", "HUB"]
            )
            return (
                self.choice([" M", "", "TOO LONG" * 9])
                if inject_error
                else self.skewed(valid_codes)
            )
        if not inject_error and (field.parent or field.name == "nsn"):
            key = (
                self.key_of(field.parent)
                if field.parent
                else next(self.stock_numbers) % 37
            )
            return self.choice(["{}", " {} ", "+00{}"]).format(key)
        return self.choice(RAW_VALUES[field.kind.name][inject_error])
