"""Test each CLI command in-process against small input files."""

import json
from dataclasses import replace
from datetime import date

import pytest

from spokehouse import jobs
from spokehouse.cli import main
from spokehouse.plans.backfill import enriched_history
from spokehouse.schemas import BIKES, RATES, TRIPS, USAGE, USAGE_ENRICHED, WEATHER
from spokehouse.streaming.usage import LIVE_USAGE
from tests.support import assert_rows, frame, trip, utc

WEATHER_CSV_HEADER = "name,datetime,temp,conditions,description"
DATE_RANGE_ARGS = ["--first-day=2023-01-05", "--last-day=2023-01-06"]


@pytest.fixture
def warehouse(warehouse):
    """Partition the warehouse by day to match the CLI default."""
    return replace(warehouse, period="day")


@pytest.fixture
def run(warehouse, capsys):
    """Return a helper that runs a CLI command on the test warehouse and returns its stdout."""

    def run_command(*args: str) -> str:
        main([*args, f"--warehouse={warehouse.root}"])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def trip_inputs(spark, stations, tmp_path) -> list[str]:
    frame(spark, TRIPS, [trip(1), trip(2)]).write.parquet(str(tmp_path / "trips"))
    stations.write.parquet(str(tmp_path / "stations"))
    return [f"--trips={tmp_path}/trips", f"--stations={tmp_path}/stations"]


@pytest.fixture
def feeds(tmp_path, monkeypatch) -> list[str]:
    # Dummy access key, used only in tests.
    monkeypatch.setenv("FEED_KEY", "made-up")
    (tmp_path / "05.01.2023").write_text("banner\nhead\nEMU|euro|1|EUR|24,000")
    (tmp_path / "Brno_2023-01-05_2023-01-06_made-up").write_text(
        f"{WEATHER_CSV_HEADER}\nBrno,2023-01-05,6,,"
    )
    return [
        *("--rate-feed", str(tmp_path), "{date:dd.MM.yyyy}"),
        *("--weather-feed", str(tmp_path), "{place}_{first_day}_{last_day}_{key}"),
        *("--key-variable=FEED_KEY", "--pause=0", *DATE_RANGE_ARGS),
    ]


def test_later_download_supersedes_earlier_download(
    warehouse, run, feeds, trip_inputs, tmp_path
):
    dir_args = [f"--rate-sheets={tmp_path}/rates", f"--weather-docs={tmp_path}/weather"]
    main(["download", *feeds, *dir_args, "--place=Brno", "--now=2024-01-01T10:00"])
    (tmp_path / "05.01.2023").write_text("banner\nhead\nEMU|euro|1|EUR|25,000")
    main(["download", *feeds, *dir_args, "--place=Brno", "--now=2024-01-01T11:00"])
    (tmp_path / "prices.txt").write_text("header\n7,Acme,100\n")

    input_args = [f"--price-lists={tmp_path}/prices.txt", *dir_args, *trip_inputs]
    stdout = run("backfill", *input_args, "--city=Brno", "--run-id=first")
    assert json.loads(stdout.splitlines()[-1]) == {"months": ["2023-01-01"]}
    expected = (date(2023, 1, 5), 1, "Main", "7", 20, 6, "Acme", 2500)
    assert_rows(enriched_history(warehouse).read(), [expected])


def test_download_exits_when_all_requests_to_a_feed_fail(spark, feeds, tmp_path):
    dir_args = [f"--rate-sheets={tmp_path}/rates", f"--weather-docs={tmp_path}/weather"]
    with pytest.raises(SystemExit, match="weather feed answered no request"):
        main(["download", *feeds, *dir_args, "--place=Nowhere"])


def test_fetch_refresh_publishes_enriched_usage(
    warehouse, run, feeds, trip_inputs, tmp_path
):
    (tmp_path / "prices.txt").write_text("header\n7,Acme,100\n")
    input_args = [f"--price-lists={tmp_path}/prices.txt", *trip_inputs]
    run(
        "fetch-refresh",
        *feeds,
        *input_args,
        "--place=Brno",
        "--city=Brno",
        "--retries=0",
    )
    enriched_df = warehouse.table(USAGE_ENRICHED).read()
    assert_rows(
        enriched_df.select("minutes_in_use", "temperature", "bike_price_czk"),
        [(20, 6, 2400)],
    )


def test_load_signed(warehouse, run, tmp_path):
    (tmp_path / "prices.txt?sig=made-up").write_text("header\n7,Acme,100\n")
    (tmp_path / "addresses").write_text(f"file://{tmp_path}/prices.txt?sig=made-up\n")
    run("load-signed", f"--addresses={tmp_path}/addresses")
    assert_rows(warehouse.table(BIKES).read().select("price_eur"), [(100,)])


def test_catch_up(spark, warehouse, run, feeds):
    warehouse.table(WEATHER).replace(
        frame(spark, WEATHER, [(date(2023, 1, 1), "Brno", 1)])
    )
    assert "FileNotFoundError" in run("catch-up", *feeds, "--place", "Brno", "Brno")
    assert_rows(warehouse.table(RATES).read().select("rate"), [(24,)])
    assert_rows(warehouse.table(WEATHER).read().select("temperature"), [(1,), (6,)])


def test_increment(spark, warehouse, run, trip_inputs):
    assert json.loads(run("increment", *trip_inputs)) == {"days": ["2023-01-05"]}
    for spec, name in {RATES: "EUR", WEATHER: "Brno"}.items():
        warehouse.table(spec).replace(
            frame(spark, spec, [(date(2023, 1, 5), name, 20)])
        )
    stdout = run("increment", *trip_inputs, "--enrich", "--city=Brno")
    assert json.loads(stdout) == {"days": [], "enriched": ["2023-01-05"]}


def test_stream(spark, warehouse, run, trip_inputs, tmp_path):
    run(
        "stream",
        "daily-usage",
        f"--landing={tmp_path}/trips",
        trip_inputs[1],
        "--period=month",
    )
    output_df = spark.read.parquet(warehouse.table(LIVE_USAGE).path)
    assert_rows(output_df.select("month", "minutes_in_use"), [(date(2023, 1, 1), 20)])


@pytest.mark.usefixtures("trip_inputs")
def test_sql(run, tmp_path):
    (tmp_path / "names.sql").write_text(
        "SELECT station_name FROM register WHERE status = :status"
    )
    bindings = [
        "--table",
        "register",
        f"{tmp_path}/stations",
        "--parameter",
        "status",
        "closed",
    ]
    stdout = run("sql", f"--file={tmp_path}/names.sql", "--name=closed", *bindings)
    assert "Old" in stdout and "Main" not in stdout


def test_compact_and_declare(spark, warehouse, run):
    row = (date(2023, 1, 5), 1, "Main", None, 10, utc("2023-01-06"), utc("2023-01-06"))
    warehouse.table(USAGE).replace(frame(spark, USAGE, [row, row]))
    run("compact")
    run("declare", "--database=compacted")
    assert_rows(USAGE.conform(spark.table("compacted.usage")), [row])
    assert run("expired") == "" and run("expired", "--now=2999-01-01").endswith(
        "/replaced\n"
    )


def test_run_and_list(spark, odd_dir, tmp_path, capsys):
    main(["run", "preview_head", odd_dir, f"--output={tmp_path}/preview"])
    assert "position" in spark.read.parquet(f"{tmp_path}/preview").columns
    main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == jobs.__all__
