"""Generate a small edge-case snapshot with many nulls, duplicates, ties and malformed strings.

All data is synthetic, including the deliberately corrupted lines and documents.
"""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from spokehouse.settings import CITY
from spokehouse.sources.snapshot import input_path
from tests.support import SNAPSHOT_TABLES, make_arrow_table, utc

BIKE_IDS = [
    "7",
    "7",
    "7",
    "8",
    "9",
    "10",
    "007",
    "7 ",
    "Ab",
    "ab",
    "É1",
    "😀",
    "￮",
    "0",
    "",
    None,
]
STATION_IDS = [1, 1, 1, 2, 3, 4, -5, 99, None]
STATION_NAMES = ["Main", "Main", "Main", "MAIN", "main ", 'The "Dock", east', "", None]
MANUFACTURERS = ["Acme", "Acme", "acme", "Żubr", "Zed ", None]
DAYS = [
    date(2020, 12, 31),
    date(2021, 1, 1),
    date(2022, 12, 19),
    date(2022, 12, 20),
    *(date(2023, 1, day) for day in (1, 2, 3, 5, 7, 8, 12, 13, 31)),
    date(2023, 2, 3),
    date(2023, 2, 4),
]
PRICE_TEXTS = [
    *(
        "100",
        "1000",
        "250.5",
        "250.50",
        "815,5",
        "654.89119213775447",
        "300.000000000000005",
    ),
    *(
        "99.999999999999995",
        "1000.00000000000001",
        "-100.1",
        "12345678901234567",
        "0007",
    ),
    *(
        "123456789012345678",
        "",
        "n/a",
        " 200",
        "+200",
        "2e2",
        ".5",
        "5.",
        "1.2.3",
        "２００",
        "5;note",
    ),
]
RATE_QUOTES = [
    *("24,217", "25", "1,0009765625", "0,0005", "999,99999999", "1234567,8915"),
    *("", "-1,5", "2.5"),
]
TEMPERATURES = [
    *("-0.1", "5.0", "5", "-5", "21.0000000005", "3.123456789"),
    *("", "n/a", "+3", "1e1", "9" * 30),
]
WEATHER_CSV_HEADERS = [
    "name,datetime,temp,conditions,description",
    'description,"temp",humidity,conditions,datetime,name',
    "name,datetime,temp,conditions,description,extra",
    "name,datetime,tempmax,windspeed",
    "Name,datetime,temp,conditions,description",
]
CSV_CELLS = [
    *('"Rain, Fog"', '"A ""mild"" day"', '"two\r\nlines"', '"gap\n\nhere"'),
    *('"N\\"', '5" deep', '""', ""),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    stations = [(1, "Main", "active"), (2, None, "active"), (2, "Park", "active")]
    stations += [(3, "", "closed"), (3, "Main", "active")]
    stations += [(4, "x", "Active"), (-5, "x", None), (None, "Main", "active")]
    return {
        "trips": _generate_trips(rng),
        "stations": stations,
        "price_lines": _generate_price_lines(rng),
        "rate_sheets": _generate_rate_sheets(rng),
        "weather_docs": _generate_weather_docs(rng),
        **_generate_stored_tables(rng),
    }


def write_snapshot(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every snapshot table as Parquet. Tables missing from `tables` are written empty."""
    for spec in SNAPSHOT_TABLES:
        pq.write_table(
            make_arrow_table(spec, tables.get(spec.name, [])),
            input_path(str(output_dir), spec),
        )
    return str(output_dir)


def _generate_trips(rng: random.Random) -> list[tuple]:
    times = [
        "00:00",
        "10:00",
        "10:10",
        "10:40",
        "10:40:00.000001",
        "11:20",
        "23:59:59.5",
    ]
    rows = []
    for _ in range(900):
        start = utc(f"{rng.choice(DAYS)} {rng.choice(times)}")
        station = rng.choice(STATION_IDS)
        end_ids = [f"{station}"] * 8 + [
            f" {station} ",
            f"+{station}",
            f"0{station}",
            f"{station}.0",
        ]
        end_ids += [
            f"\t{station}",
            f"{station}\n",
            "2",
            "3",
            "4",
            "77",
            "",
            "9" * 19,
            None,
        ]
        rows.append(
            (
                rng.randrange(600),
                rng.choice([start] * 15 + [None]),
                station,
                rng.choice(STATION_NAMES),
                rng.choice(end_ids),
                rng.choice(BIKE_IDS),
                rng.choice(["electric"] * 8 + ["Electric", "classic", None]),
                rng.choice([10, 10, 30, 40, 1, 0, -3, 840, 1440, 50_000, None]),
                rng.choice(["annual", "day pass", "", None]),
                start.replace(minute=0, second=0, microsecond=0)
                + timedelta(hours=rng.choice([1, 1, 1, 25, 26, 700, -30])),
            )
        )
    tied_rows = [
        (*row[:7], rng.choice([None, 99]), *row[8:]) for row in rng.sample(rows, 40)
    ]
    late_duplicates = [
        (*row[:9], row[9] + timedelta(days=40)) for row in rng.sample(rows, 40)
    ]
    return rows + tied_rows + late_duplicates + rng.sample(rows, 40)


def _generate_price_lines(rng: random.Random) -> list[tuple]:
    def generate_line() -> str:
        bike_id = rng.choice([*BIKE_IDS, "new", '"8"']) or ""
        manufacturer = rng.choice(MANUFACTURERS) or ""
        full_line = f"{bike_id}{rng.choice(',,;|/')}{manufacturer}{rng.choice(',,;|')}{rng.choice(PRICE_TEXTS)}"
        return rng.choice(
            [full_line] * 12 + ["", bike_id, ",,", " ", f"{bike_id},a\rb,100"]
        )

    landing_times = {
        "A list+1%.txt": "2023-01-03",
        "b.txt": "2021-01-01",
        "c.txt": "2023-01-07 23:59",
    }
    rows = [("d.txt", 1, "bike_id,manufacturer,price_eur", utc("2023-01-31"))]
    for name, landed_at in landing_times.items():
        lines = [
            "bike_id,manufacturer,price_eur",
            *(generate_line() for _ in range(70)),
        ]
        rows += [
            (name, line_no, text, utc(landed_at))
            for line_no, text in enumerate(lines, 1)
        ]
    rng.shuffle(rows)
    return rows


def _generate_rate_sheets(rng: random.Random) -> list[tuple]:
    def generate_line() -> str:
        amount = rng.choice(["1", "1", "1", "3", "100", "0", "", "1,5", "99999999"])
        currency_code = rng.choice(["EUR", "EUR", "EUR", "QAA", "eur", ""])
        fields = [
            rng.choice(["Eurozóna", ""]),
            rng.choice(["euro", " x"]),
            amount,
            currency_code,
        ]
        full_line = "|".join([*fields, rng.choice(RATE_QUOTES)])
        return rng.choice([full_line] * 8 + ["", "a|b", "a|b|1|EUR|2|x"])

    rows = []
    for fetch_id, day in enumerate(rng.sample(DAYS * 3, 40), start=5):
        date_header = rng.choice(
            [f"{day:%d.%m.%Y} #1", "30.02.2023 #9", "1.1.2023 #1", ""]
        )
        lines = [date_header, "a|b|1|EUR|9", *(generate_line() for _ in range(5))]
        body = rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"])
        body = rng.choice([body] * 9 + [None, "", "<html>\n<p>busy</p>\n</html>"])
        rows.append(
            (
                fetch_id,
                day,
                utc("2023-03-01") - timedelta(hours=rng.randrange(99)),
                body,
            )
        )
    return rows


def _generate_weather_docs(rng: random.Random) -> list[tuple]:
    def generate_record(header: str) -> str:
        cells = {
            "name": rng.choice([f'"{CITY}"'] * 4 + ["Ørby", " Ørby", ""]),
            "datetime": rng.choice(
                [*map(str, DAYS), "2023-02-30", "2023-1-5", "2023-01-05 ", ""]
            ),
            "temp": rng.choice(TEMPERATURES),
        }
        fields = [
            cells.get(name.strip('"'), rng.choice(CSV_CELLS))
            for name in header.split(",")
        ]
        return ",".join(
            rng.choice([fields] * 8 + [fields[:2], [*fields, "more"], [], ["", ""]])
        )

    rows = []
    for fetch_id in range(95, 135):
        header = rng.choice(WEATHER_CSV_HEADERS)
        lines = [*rng.choice([[], [""]]), header]
        lines += [generate_record(header) for _ in range(rng.randrange(12))]
        body = rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"])
        body = rng.choice([body] * 9 + [None, "", "Allowance used up, try tomorrow"])
        place = rng.choice(["Austin", "Austin", "austin", "Ørby/Øst_1 + 50%", ""])
        fetched_at = utc("2023-03-01") - timedelta(hours=rng.randrange(99))
        rows.append((fetch_id, place, DAYS[0], DAYS[1], fetched_at, body))
    return [*rows, (200, "Nowhere", DAYS[0], DAYS[1], utc("2023-03-01"), None)]


def _generate_stored_tables(rng: random.Random) -> dict[str, list]:
    def generate_rows(n_rows: int, *columns: list) -> list[tuple]:
        timestamps = [utc("2023-01-01"), utc("2023-01-02"), utc("2023-01-03")]
        rows = [
            tuple(map(rng.choice, (*columns, timestamps, timestamps)))
            for _ in range(n_rows)
        ]
        return rows + rows[:3]

    def make_nullable_decimals(*values: str) -> list:
        return [*map(Decimal, values), None]

    days = [*DAYS, None]
    large_price = "98765432109876543.21"
    prices = make_nullable_decimals(
        "100", "1000", "654.89119213775447", "100.1", "-100.1", large_price
    )
    rates = make_nullable_decimals("24.217", "25", "23.4567890123457", "0", "-1")
    temperatures = make_nullable_decimals(
        "-0.1", "5", "-5", "0.005", "17.999999999", "-0.015"
    )
    return {
        "stored_bikes": generate_rows(
            22, BIKE_IDS[:6] + BIKE_IDS[9:], MANUFACTURERS, prices
        ),
        "stored_rates": generate_rows(
            40, days, ["EUR", "EUR", "QAA", "eur", None], rates
        ),
        "stored_weather": generate_rows(
            35, days, [CITY, CITY, "Ørby", None], temperatures
        ),
        "stored_usage": generate_rows(
            400,
            days,
            STATION_IDS,
            STATION_NAMES,
            BIKE_IDS,
            [5, 5, 20, 31, -2, 900, None],
        ),
    }
