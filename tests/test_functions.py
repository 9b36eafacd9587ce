"""Test column functions against Python's exact arithmetic and CSV reader."""

import csv
import io
import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, transform

from spokehouse.functions import dates, numbers, text
from spokehouse.schemas import NUMERIC, PRICE, RATE
from tests.support import frame, collect_tuples, utc

HIGH_PRECISION_CONTEXT = Context(prec=100, rounding=ROUND_HALF_UP)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(request, spark, configure):
    """Apply a column function to rows of the given types, with and without ANSI mode."""
    configure({"spark.sql.ansi.enabled": request.param})

    def apply(function, dtypes: list[str], rows) -> list:
        ddl = ", ".join(f"c{index} {dtype}" for index, dtype in enumerate(dtypes))
        df = frame(
            spark, ddl, [row if isinstance(row, tuple) else (row,) for row in rows]
        )
        return [
            row[0] for row in collect_tuples(df.select(function(*map(col, df.columns))))
        ]

    return apply


def test_parse_integer_accepts_optional_sign_and_ascii_digits(evaluate):
    valid = {
        "5": 5,
        " +05 ": 5,
        "-0": 0,
        "9223372036854775807": 2**63 - 1,
        "0" * 30 + "1": 1,
    }
    invalid = [
        "12.0",
        "",
        " ",
        "+",
        "1 2",
        "\t5",
        "5\n",
        "５",
        "9223372036854775808",
        "1e2",
        None,
    ]
    cases = {**valid, **dict.fromkeys(invalid)}
    assert evaluate(numbers.parse_integer, ["string"], cases) == list(cases.values())


def test_parse_decimal_accepts_dot_or_comma_and_rounds_half_away_from_zero(evaluate):
    valid = {
        "815,5": Decimal("815.5"),
        "-0.000000000000005": Decimal("-1e-14"),
        "12345678901234567": Decimal("12345678901234567"),
        "1." + "4" * 60: Decimal("1." + "4" * 14),
        "0" * 60 + "7": Decimal(7),
    }
    invalid = [
        "1" * 18,
        "99999999999999999.999999999999995",
        "+1",
        " 1",
        "1.",
        ".5",
        "1,2,3",
        "1\n",
    ]
    cases = {**valid, **dict.fromkeys(invalid)}
    parsed = evaluate(
        lambda value: numbers.parse_decimal(value, PRICE, ".,"), ["string"], cases
    )
    assert parsed == list(cases.values())


def exact_unit_rate(quote: str, amount: str) -> Decimal | None:
    rate = Fraction(quote.replace(",", ".")) / int(amount)
    scale = next(n for n in range(13, -30, -1) if rate * Fraction(10) ** n < 10**10)
    rounded = round(rate, scale)
    return (
        HIGH_PRECISION_CONTEXT.divide(rounded.numerator, rounded.denominator)
        if rounded < 1000
        else None
    )


def test_unit_rate_is_rounded_once_half_to_even(evaluate):
    rng = random.Random(3)
    cases = [
        ("1", "3"),
        ("100", "3"),
        ("0", "7"),
        ("999,99999995", "1"),
        ("9" * 22, "1"),
    ]
    cases += [
        ("1,0009765625", "1"),
        ("1,0009765635", "1"),
        ("1,00097656250000000001", "1"),
    ]
    cases += [
        ("0,00000000000005", "1"),
        ("0,00000000000015", "1"),
        ("1", "1" + "0" * 20),
    ]
    for _ in range(3000):
        integer_part = rng.randrange(10 ** rng.randrange(6))
        quote = f"{integer_part},{rng.randrange(10 ** rng.randrange(1, 17))}"
        cases.append(
            (quote, str(rng.choice([1, 2, 3, 7, 60, 100, 1024, 1000, 99_999_999])))
        )
    rates = evaluate(numbers.unit_rate, ["string", "string"], cases)
    assert rates == [exact_unit_rate(*case) for case in cases]


def test_unit_rate_is_null_for_invalid_input_or_zero_amount(evaluate):
    cases = [(quote, "1") for quote in ("1.5", "-1", "1,", None)]
    cases += [("1,5", amount) for amount in ("0", "1,0", None)]
    assert evaluate(numbers.unit_rate, ["string", "string"], cases) == [None] * len(
        cases
    )


def test_convert_currency_rounds_exact_product(evaluate):
    rng = random.Random(4)
    raw_cases = [("654.89119213775447", "24.217"), ("100.1", "25"), ("-100.1", "25")]
    raw_cases += [
        ("99999999999999999.99999999999999", "999.9999999999999"),
        ("10000000.02", "-25"),
    ]
    raw_cases += [
        ("4999999999999.99999999999999", "0.0000000000001"),
        ("5000000000000", "1e-13"),
    ]
    cases = [(Decimal(price), Decimal(rate)) for price, rate in raw_cases]
    for _ in range(3000):
        digits = rng.choice([17, 21, 22, 31])
        price = HIGH_PRECISION_CONTEXT.scaleb(
            Decimal(rng.randrange(-(10**digits) + 1, 10**digits)), -14
        )
        cases.append((price, Decimal(rng.randrange(10**16)).scaleb(-13)))
    converted = evaluate(numbers.convert_currency, [PRICE, RATE], cases)
    assert converted[:3] == [15859, 2503, -2503]
    assert converted == [
        HIGH_PRECISION_CONTEXT.quantize(
            HIGH_PRECISION_CONTEXT.multiply(*case), Decimal(1)
        )
        for case in cases
    ]


def test_exact_difference_preserves_nine_decimal_places(evaluate):
    cases = [(Decimal("3.000000004"), Decimal("-1.000000003"))]
    assert evaluate(numbers.exact_difference, [NUMERIC] * 2, cases) == [
        Decimal("4.000000007")
    ]


def test_interpolate_avoids_double_rounding(evaluate):
    cases = [
        (Decimal("0.005"), Decimal("0.004999999"), 1, 3_000_000),
        (Decimal("0"), Decimal("-0.01"), 1, 2),
        (Decimal("1e20"), Decimal("4e20"), 1, 3),
    ]
    dtypes = [NUMERIC, NUMERIC, "int", "int"]
    values = evaluate(
        lambda *columns: numbers.interpolate(*columns, decimals=2), dtypes, cases
    )
    assert values == [0, Decimal("-0.01"), Decimal("2e20")]


def test_day_and_hour_functions_use_utc(evaluate):
    timestamps = [
        utc("2023-01-05 23:59:59.999999"),
        utc("2023-01-06"),
        utc("1969-12-31 23:59:59.5"),
    ]
    days = [date(2023, 1, 5), date(2023, 1, 6), date(1969, 12, 31)]
    hours = [utc("2023-01-05 23:00"), utc("2023-01-06"), utc("1969-12-31 23:00")]
    assert evaluate(dates.utc_day, ["timestamp"], timestamps) == days
    assert evaluate(dates.hour_start, ["timestamp"], timestamps) == hours
    assert evaluate(dates.hour_of_day, ["timestamp"], timestamps) == [23, 0, 23]


def test_date_parsers_accept_only_well_formed_valid_dates(evaluate):
    iso = [
        "2024-02-29",
        "2023-02-29",
        "2023-1-5",
        "2023-01-05 ",
        "2023-01-05T10",
        "0000-01-01",
    ]
    assert (
        evaluate(dates.parse_iso_date, ["string"], iso)
        == [date(2024, 2, 29)] + [None] * 5
    )
    dotted = ["06.01.2023 #5", "31.04.2023", " 06.01.2023", ""]
    parsed = evaluate(dates.parse_leading_dotted_date, ["string"], dotted)
    assert parsed == [date(2023, 1, 6), None, None, None]


def test_csv_parsing_matches_standard_library(evaluate):
    rng = random.Random(5)
    tokens = ["a", "ž", " ", ",", '"', "\\", "\n", "\r\n", "$1"]
    long_field = '"' + '""x' * 50_000 + '"'
    documents = [
        'a,5" deep,b\n"x"y,z\n',
        'a,"never closed\nb',
        '\n\r\n""\n,\n',
        long_field,
    ]
    for _ in range(300):
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        for _ in range(rng.randrange(5)):
            fields = (
                rng.choices(tokens, k=rng.randrange(5)) for _ in range(rng.randrange(4))
            )
            writer.writerow(map("".join, fields))
        documents.append(buffer.getvalue())

    def parse_csv(document):
        rows = text.csv_records(document)
        return transform(rows, lambda row: transform(row, text.csv_unquote))

    expected = [
        [row for row in csv.reader(io.StringIO(d, newline="")) if row]
        for d in documents
    ]
    assert evaluate(parse_csv, ["string"], documents) == expected


def test_split_fields_treats_delimiters_as_literals(evaluate):
    lines = ["a^b-c]d\\e&f,g"]
    fields = evaluate(lambda line: text.split_fields(line, "^-]\\&"), ["string"], lines)
    assert fields == [["a", "b", "c", "d", "e", "f,g"]]


def test_plain_id_lowercases_only_ascii(evaluate):
    assert evaluate(text.plain_id, ["string"], [" 007AÉ0 ", "000", "0 1"]) == [
        "7aÉ0",
        "",
        " 1",
    ]
