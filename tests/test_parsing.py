"""Test parsing of CSV exports, provider responses and topic messages. All malformed inputs are synthetic."""

import json
import math
from datetime import date

from airshed.schemas import (
    CITY_DAY_SCHEMA,
    FETCH_SCHEMA,
    INPUT_TABLE_SCHEMAS,
    POLL_SCHEMA,
)
from airshed.sources.exports import parse_exports, read_exports
from airshed.sources.responses import parse_pollution, parse_secondary, parse_weather
from tests.support import timestamp_at, column, collect_tuples

CSV_EXPORTS = [
    'City,Date,AQI,PM2.5,PM10,Temperature,Humidity\r\n"New  Arden, Ostria",2025-01-31, 80 ,1.2e1,.5,-3,NA\r\n\r\n',
    " date ,Remark,LOCATION,city,pm25,PM2.5,temp\n"
    + '2025-02-30,"a, ""b""",Brill,na,7,"41,5",1d\n\n2025-1-2,,,"O""Kell"\n ',
]
EXPECTED_RECORDS = [
    ("New  Arden, Ostria", date(2025, 1, 31), 80.0, 12.0, 0.5, -3.0, None),
    ("Brill", None, None, 7.0, None, None, None),
    ('O"Kell', None, None, None, None, None, None),
    (None,) * 7,
]


def make_payload_df(frame, schema, id_column: str, payload_column: str, payloads):
    return frame(
        schema,
        [
            {id_column: n, payload_column: payload, "received_at": timestamp_at()}
            for n, payload in enumerate(payloads)
        ],
    )


def test_parse_exports_uses_per_file_headers(frame):
    csv_texts = [*CSV_EXPORTS, "", None, "City"]
    files_df = frame(
        INPUT_TABLE_SCHEMAS["history_files"],
        [(n, "f", text) for n, text in enumerate(csv_texts)],
    )
    record_keys = [(0, 1), (1, 1), (1, 2), (1, 3)]
    assert collect_tuples(parse_exports(files_df)) == [
        (*key, *record) for key, record in zip(record_keys, EXPECTED_RECORDS)
    ]


def test_read_exports_handles_files_split_across_partitions(spark, tmp_path):
    long_export = "AQI,City\n" + "".join(f"{n},Long\n" for n in range(2000))
    for index, text in enumerate([*CSV_EXPORTS, "", long_export]):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        actual = collect_tuples(read_exports(spark, str(tmp_path)), *CITY_DAY_SCHEMA)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {row for row in actual if row[0] != "Long"} == set(EXPECTED_RECORDS)
    assert [row[2] for row in actual if row[0] == "Long"] == list(range(2000))


def test_both_readers_keep_repeated_header_rows(spark, frame, tmp_path):
    text = "City,AQI\nArden,1\nCity,AQI\nBrill,2\n"
    (tmp_path / "joined.csv").write_text(text)
    parsed_dfs = read_exports(spark, str(tmp_path)), parse_exports(
        frame(INPUT_TABLE_SCHEMAS["history_files"], [(1, "f", text)])
    )
    for parsed_df in parsed_dfs:
        assert collect_tuples(parsed_df, "city", "aqi") == [
            ("Arden", 1),
            ("Brill", 2),
            ("City", None),
        ]


def test_parse_weather_extracts_fields_and_flags_invalid_responses(frame):
    valid_cases = {
        '{"coord":{"lat":1.5,"lon":2},"main":{"humidity":120}}': (
            1.5,
            2.0,
            120,
            "unknown",
        ),
        '{"weather":[{"description":"haze"},{"description":"x"}]}': (
            0.0,
            0.0,
            None,
            "haze",
        ),
        '{"coord":null,"weather":[],"main":{"humidity":null},"dt":"n/a"}': (
            0.0,
            0.0,
            None,
            "unknown",
        ),
        '{"coord":{},"weather":[{"id":"x"}]}': (None, None, None, None),
        '{"weather":"none","wind":7,"main":{"humidity":5}}': (0.0, 0.0, 5, "unknown"),
        '{"weather":[{"description":"fog"},"x"],"main":{"humidity":6}}': (
            0.0,
            0.0,
            6,
            "fog",
        ),
        " {} ": (0.0, 0.0, None, "unknown"),
    }
    type_mismatches = [
        '{"main":{"humidity":50.5}}',
        '{"main":{"pressure":99999999999}}',
        '{"main":{"temp":"21"}}',
        '{"wind":{"speed":"NaN"}}',
        '{"clouds":{"all":[]}}',
    ]
    malformed = [
        None,
        "",
        "null",
        "[{}]",
        "<html>busy</html>",
        '{"main":{"temp":21}',
        "{} trailing",
        "{}}",
        "{'a':1}",
    ]
    parsed_df = parse_weather(
        make_payload_df(
            frame,
            POLL_SCHEMA,
            "poll_id",
            "body",
            [*valid_cases, *type_mismatches, *malformed],
        )
    )
    actual = collect_tuples(
        parsed_df,
        "poll_id",
        "usable",
        "latitude",
        "longitude",
        "humidity",
        "weather_description",
    )
    assert [row[1] for row in actual] == [True] * len(valid_cases) + [False] * len(
        type_mismatches + malformed
    )
    assert [row[2:] for row in actual[: len(valid_cases)]] == list(valid_cases.values())


def test_parse_pollution_uses_only_first_measurement(frame):
    valid_cases = {
        '{"list":[{"main":{"aqi":4},"components":{"pm2_5":0}},{"main":{"aqi":"high"}}]}': (
            250,
            0.0,
        ),
        '{"list":[{"main":{"aqi":9},"components":{"pm2_5":3.5,"nh3":"x"}}]}': (0, 3.5),
        '{"list":[{}]}': (None, None),
        '{"list":[{"main":{"aqi":1}},7,{}]}': (50, None),
    }
    invalid_payloads = [
        "{}",
        '{"list":[]}',
        '{"list":[null]}',
        '{"list":[3]}',
        '{"list":{}}',
        '{"list":[{"components":{"co":"1"}}]}',
    ]
    parsed_df = parse_pollution(
        make_payload_df(
            frame, POLL_SCHEMA, "poll_id", "body", [*valid_cases, *invalid_payloads]
        )
    )
    actual = collect_tuples(parsed_df.where("usable"), "poll_id", "aqi", "pm25")
    assert actual == [
        (index, *values) for index, values in enumerate(valid_cases.values())
    ]


def test_parse_secondary_keeps_rows_with_invalid_payloads(frame):
    payloads = [
        '{"current":{"pm2_5":"7","pm10":9}}',
        '{"current":{"pm2_5":7,"pm10":9}',
        '{"error":true}',
        None,
    ]
    parsed_df = parse_secondary(
        make_payload_df(frame, FETCH_SCHEMA, "fetch_id", "body", payloads)
    )
    assert (
        collect_tuples(parsed_df, "open_aq_pm25", "open_aq_pm10")
        == [(None, 9.0)] + [(None, None)] * 3
    )
