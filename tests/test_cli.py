"""End-to-end tests that chain jobs through the CLI, as a scheduler would run them."""

from airshed.cli import main
from airshed.queries.plain_sql import load_statement
from airshed.schemas import BASELINE_SCHEMA, READING_SCHEMA
from airshed.sources.stores import BaselineTable
from airshed.streaming import monitoring
from airshed.streaming.notifications import NotificationStores
from tests.support import (
    assert_same_rows,
    timestamp_at,
    read_parquet_rows,
    make_reading,
    run_sql,
    collect_tuples,
)


def test_alert_pipeline_from_ingestion_to_retention(spark, data_dir, tmp_path):
    columns = 'city, obs_date AS date, aqi, pm25 AS "PM2.5", pm10'
    run_sql(f"SELECT {columns} FROM city_days", data_dir).to_pandas().to_csv(
        tmp_path / "days.csv", index=False
    )
    baselines, topics, stores = (
        f"--{name}={tmp_path / name}" for name in ("baselines", "topics", "stores")
    )

    main(["build-baselines", f"--csv={tmp_path}/days.csv", baselines])
    main(["ingest", f"--data={data_dir}", topics, "--run-id=first"])
    main(
        ["live-analytics", topics, baselines, f"--state={tmp_path}/analytics", "--once"]
    )
    main(
        [
            "live-notifications",
            topics,
            stores,
            f"--state={tmp_path}/notifications",
            "--once",
        ]
    )

    alerts = NotificationStores(spark, tmp_path / "stores").alerts
    expected = run_sql(load_statement("replay_polls_to_alerts"), data_dir).drop_columns(
        "validation_status"
    )
    stored_df = (
        alerts.read()
        .withColumnRenamed("reading_id", "poll_id")
        .select(*expected.column_names)
    )
    assert_same_rows(stored_df.toArrow(), expected)

    main(["list-alerts", stores, "--limit=3", f"--output={tmp_path}/newest"])
    latest_alerts = collect_tuples(
        spark.read.parquet(f"{tmp_path}/newest"), "reading_id"
    )
    assert [reading_id for (reading_id,) in latest_alerts] == sorted(
        expected["poll_id"].to_pylist()
    )[-3:]

    city = expected["city_key"][0].as_py()
    main(
        [
            "list-latest",
            stores,
            f"--search={city[1:].upper()}",
            f"--output={tmp_path}/found",
        ]
    )
    matched_keys = [
        key
        for (key,) in collect_tuples(
            spark.read.parquet(f"{tmp_path}/found"), "city_key"
        )
    ]
    assert city in matched_keys and all(city[1:] in key for key in matched_keys)

    main(["compact", stores, "--now=2000-01-01"])
    main(
        [
            "look-up",
            "latest",
            stores,
            f"--named={city.upper()}",
            f"--output={tmp_path}/city",
        ]
    )
    assert read_parquet_rows(tmp_path / "city", "city_key") == [(city,)]
    main(["list-urgent", stores, "--levels", "SEVERE", f"--output={tmp_path}/severe"])
    assert len(read_parquet_rows(tmp_path / "severe", "aqi")) == expected[
        "risk_level"
    ].to_pylist().count("SEVERE")

    main(["retention", stores, "--days=1", "--now=2100-01-01"])
    assert read_parquet_rows(tmp_path / "stores/alerts", "reading_id") == []
    main(["dashboard", "summary", stores, f"--output={tmp_path}/summary"])
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/summary"), "alerts_held") == [
        (min(100, len(expected)),)
    ]


def test_monitoring_and_deviation_jobs_consume_routed_readings(spark, frame, tmp_path):
    readings = frame(
        READING_SCHEMA,
        [
            make_reading(1, observed_at=timestamp_at()),
            make_reading(200, observed_at=timestamp_at()),
        ],
    )
    readings.write.parquet(f"{tmp_path}/readings")
    topics, source, *tables = (
        f"--{name}={tmp_path / name}"
        for name in ("topics", "readings", "baselines", "target")
    )
    main(["live-routing", topics, source, f"--state={tmp_path}/routing", "--once"])

    BaselineTable(spark, tmp_path / "baselines").replace(
        frame(BASELINE_SCHEMA, [{"city_key": "arden", "average_aqi": 40}])
    )
    main(
        [
            "live-deviations",
            topics,
            *tables,
            f"--state={tmp_path}/deviations",
            "--batch-files=1",
            "--once",
        ]
    )
    assert read_parquet_rows(tmp_path / "target", "aqi_deviation_percent") == [
        (100,),
        (100,),
    ]

    main(
        [
            "live-monitoring",
            *(f"--{name}={tmp_path / name}" for name in ("topics", "stores", "state")),
            "--once",
        ]
    )
    assert collect_tuples(
        monitoring.open_reading_table(spark, tmp_path / "stores/first_copies").read(),
        "reading_id",
    ) == [(1,)]
    assert collect_tuples(
        monitoring.OutageTracker(spark, tmp_path / "stores/outages").read(), "status"
    ) == [("closed",)]
