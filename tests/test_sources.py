"""Test that source files and objects round-trip unchanged, regardless of size."""

import hashlib
import io
import traceback
import urllib.request
from datetime import date
from decimal import Decimal

import pytest

from spokehouse.filesystem import Folder
from spokehouse.plans.loads import load_signed_lists
from spokehouse.schemas import BIKES, PRICE_LINES, RATE_SHEETS, WEATHER_DOCS
from spokehouse.settings import FIRST_RUN, SECOND_RUN, DayRange
from spokehouse.sinks.files import write_files
from spokehouse.sources.files import read_lines
from spokehouse.sources.landing import land_range_feed
from spokehouse.sources.price_lists import (
    head_latest_prices,
    read_price_fields,
    write_price_lists,
)
from spokehouse.sources.rate_sheets import (
    latest_rates,
    read_rate_sheets,
    write_rate_sheets,
)
from spokehouse.sources.weather import (
    SKIPPED_DOCUMENTS,
    read_observations,
    read_weather_docs,
    write_weather_docs,
)
from tests.support import assert_rows, list_parquet_files, frame, collect_tuples

WEATHER_CSV_HEADER = "name,datetime,temp,conditions,description"


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3001",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = ["" if n % 9 == 0 else f"ž{n}," + "x" * (n % 13) for n in range(3000)]
    lines[500] = "longer than a split " * 350
    (tmp_path / "crlf.txt").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "l f+%.txt").write_bytes("\n".join(lines).encode())
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    expected = [
        (name, *line)
        for name in ("crlf.txt", "l f+%.txt")
        for line in enumerate(lines, 1)
    ]
    assert_rows(read_lines(spark, str(tmp_path)), expected)


def test_long_price_list_preserves_line_numbers_across_part_files(spark, tmp_path):
    lines = [("list.txt", n, f"line {n}") for n in (1, 2, 3, 4, 6, 7, 20)]
    write_price_lists(
        frame(spark, PRICE_LINES, lines[::-1]), str(tmp_path), lines_per_part=3
    )
    assert (tmp_path / "list.txt").read_bytes() == b"line 1\r\nline 2\r\nline 3\r\n"
    assert len(list(tmp_path.iterdir())) == 4
    assert_rows(read_lines(spark, str(tmp_path)).filter("line_text != ''"), lines)


@pytest.mark.parametrize("name", ["../outside.txt", "_hidden.txt", ""])
def test_write_files_rejects_invalid_file_names(spark, tmp_path, name):
    with pytest.raises(Exception, match="Not a usable file name"):
        files_df = frame(spark, "file_name string, text string", [(name, "x")])
        write_files(files_df, str(tmp_path / "in"))
    assert not (tmp_path / "outside.txt").exists()


def test_read_price_fields_supports_custom_separators(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"header\r\n008X /Acme;1,5\r\n")
    fields_df = read_price_fields(spark, str(tmp_path), separators="/;")
    assert_rows(fields_df, [("a.txt", 2, "008X ", "Acme", "1,5", 3)])


def test_price_preview_follows_line_order_after_deduplication(spark):
    lines = ["header", "1,A,100", "2,B,200", "3,C,300", "1,D,"]
    lines_df = frame(
        spark, PRICE_LINES, [("a.txt", *line) for line in enumerate(lines, 1)]
    )
    assert collect_tuples(head_latest_prices(lines_df, 2)) == [
        (1, "2", "B", 200),
        (2, "3", "C", 300),
    ]


def test_rates_use_request_date_and_are_filtered_by_date_range(spark, tmp_path):
    body = "05.01.2024 #4\nhead\nEMU|euro|1|EUR|24,217\nJaponsko|jen|100|JPY|16,025\n"
    saturday = date(2024, 1, 6)
    sheets = [
        (1, date(2024, 1, 5), None, body),
        (2, saturday, None, body),
        (3, saturday),
    ]
    write_rate_sheets(frame(spark, RATE_SHEETS, sheets), str(tmp_path))
    # Simulate a failed fetch whose response is not valid UTF-8.
    (tmp_path / "2024-01-06_4.txt").write_bytes(b"\xff\xfe busy")
    rates_df = latest_rates(
        read_rate_sheets(spark, str(tmp_path), DayRange(saturday, saturday))
    )
    expected = {"EUR": Decimal("24.217"), "JPY": Decimal("0.16025")}
    assert_rows(
        rates_df.drop("line_no"), [(saturday, *quote, 2) for quote in expected.items()]
    )


@pytest.fixture
def weather_folder(spark, tmp_path):
    docs = [
        (1, "Austin", f'extra,{WEATHER_CSV_HEADER}\n99,"A, B",2024-01-06,-0.8,,'),
        (2, "Austin", "name,datetime,conditions\nA,2024-01-07,Clear"),
        (3, "Austin", None),
        (4, "Dallas", f"{WEATHER_CSV_HEADER}\nDallas,2024-01-06,3,Clear,Dry"),
    ]
    rows = [
        {"fetch_id": fetch_id, "place": place, "body": body}
        for fetch_id, place, body in docs
    ]
    write_weather_docs(frame(spark, WEATHER_DOCS, rows), str(tmp_path / "weather"))
    return str(tmp_path / "weather")


def test_skipped_weather_documents_are_reported(warehouse, weather_folder):
    observations_df = read_observations(warehouse, weather_folder)
    expected = [("A, B", Decimal("-0.8")), ("Dallas", 3)]
    assert_rows(observations_df.select("city", "temperature"), expected)
    missing_columns = dict(collect_tuples(warehouse.rejected(SKIPPED_DOCUMENTS).read()))
    assert missing_columns == {
        2: ["temp", "description"],
        3: WEATHER_CSV_HEADER.split(","),
    }


def test_range_feed_includes_only_requested_places_and_dates(
    spark, warehouse, weather_folder
):
    first_day = date(2024, 1, 6)
    last_day = date(2024, 1, 7)
    places_df = frame(spark, "place string", [("Austin",), ("Austin",)])
    landed_df = land_range_feed(
        warehouse, weather_folder, places_df, DayRange(first_day, last_day)
    )
    expected = [(first_day, True, "A, B"), (last_day, False, None)]
    assert_rows(landed_df.select("date", "delivered", "city"), expected)


def test_weather_files_are_selected_by_observation_date_not_file_name(
    spark, mounted_store
):
    place = "กรุงเทพมหานคร" * 9
    other_day = date(2020, 1, 1)
    target_day = date(2024, 1, 6)
    docs = [
        (
            1234567,
            place,
            other_day,
            other_day,
            None,
            f'{WEATHER_CSV_HEADER}\nBangkok,"{target_day}",31,,',
        ),
        (
            -2,
            place,
            target_day,
            target_day,
            None,
            f"{WEATHER_CSV_HEADER}\nBangkok,{other_day},30,,",
        ),
    ]
    for _ in range(2):
        write_weather_docs(frame(spark, WEATHER_DOCS, docs), mounted_store)
    docs_df = read_weather_docs(spark, mounted_store, DayRange(target_day, target_day))
    assert_rows(docs_df, [(1234567, place, docs[0][-1])])
    assert Folder(spark, mounted_store).names("1/234") == ["567.csv"]
    assert not any(file.endswith(".csv") for file in docs_df.inputFiles())


def test_signed_lists_update_bikes_only_if_all_urls_are_readable(warehouse, tmp_path):
    valid_sig = "sig=" + "made-up"
    bad_sig = "sig=" + "forged"
    padding = f"9,{'x' * 1000},1\r\n" * 9000
    (tmp_path / f"a.txt?{valid_sig}").write_text(
        f"head\r\n7,Old,1\r\n{padding}9,Last,2\r\n8,Acme,3"
    )
    (tmp_path / f"b c.txt?{valid_sig}").write_text("head\n7;New|4,5\n")
    url_a = f"file://{tmp_path}/a.txt"
    url_b = f"file://{tmp_path}/b%20c.txt"
    bikes_df = load_signed_lists(
        warehouse, [f"{url_b}?{valid_sig}", f"{url_a}?{valid_sig}"], FIRST_RUN
    )
    expected = [("7", "New", "b c.txt"), ("8", "Acme", "a.txt"), ("9", "Last", "a.txt")]
    assert_rows(bikes_df.select("bike_id", "manufacturer", "file_name"), expected)

    files_before = list_parquet_files(warehouse.table(BIKES).path)
    with pytest.raises(Exception, match="Could not read b c.txt") as exc_info:
        load_signed_lists(
            warehouse, [f"{url_a}?{valid_sig}", f"{url_b}?{bad_sig}"], SECOND_RUN
        )
    assert bad_sig not in str(exc_info.value) and valid_sig not in str(exc_info.value)
    assert list_parquet_files(warehouse.table(BIKES).path) == files_before
