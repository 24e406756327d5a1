"""Parse raw provider responses into flat, typed rows.

These transformations are stateless and work on both batch and streaming DataFrames. They do not deduplicate responses.
"""

from pyspark.sql import DataFrame

from airshed.functions import json
from airshed.functions.text import lookup
from airshed.plans.frames import with_columns, with_columns_no_pushdown
from airshed.schemas import Schema

# The subset of fields parsed from each provider's response.
WEATHER_BODY_SCHEMA = {
    "coord": "struct<lat: double, lon: double>",
    "weather": "array<struct<description: string>>",
    "main": "struct<temp: double, humidity: int, pressure: int>",
    "wind": "struct<speed: double>",
    "clouds": "struct<all: int>",
}
POLLUTION_BODY_SCHEMA = {
    "list": """array<struct<
        main: struct<aqi: int>,
        components: struct<pm2_5: double, pm10: double, no2: double, o3: double, so2: double, co: double>>>"""
}
SECONDARY_BODY_SCHEMA = {"current": "struct<pm2_5: double, pm10: double>"}

# JSON path and data type of each numeric field in a provider's response.
WEATHER_NUMERIC_FIELDS = {
    "latitude": ("coord.lat", "double"),
    "longitude": ("coord.lon", "double"),
    "temperature": ("main.temp", "double"),
    "humidity": ("main.humidity", "int"),
    "pressure": ("main.pressure", "int"),
    "wind_speed": ("wind.speed", "double"),
    "cloud_percentage": ("clouds.all", "int"),
}
POLLUTION_NUMERIC_FIELDS = {
    "aqi_level": ("list[0].main.aqi", "int"),
    "pm25": ("list[0].components.pm2_5", "double"),
    "pm10": ("list[0].components.pm10", "double"),
    "no2": ("list[0].components.no2", "double"),
    "o3": ("list[0].components.o3", "double"),
    "so2": ("list[0].components.so2", "double"),
    "co": ("list[0].components.co", "double"),
}
SECONDARY_NUMERIC_FIELDS = {
    "open_aq_pm25": ("current.pm2_5", "double"),
    "open_aq_pm10": ("current.pm10", "double"),
}

# Representative AQI for each of the provider's five levels.
AQI_BY_LEVEL = {1: 50, 2: 100, 3: 150, 4: 250, 5: 350}

NumericFields = dict[str, tuple[str, str]]


def parse_weather(polls: DataFrame) -> DataFrame:
    """Add the weather fields and the `usable` flag, replacing the coordinates with those in the response."""
    return with_columns(
        _with_numeric_fields(polls, WEATHER_BODY_SCHEMA, WEATHER_NUMERIC_FIELDS),
        latitude="IF(record.object.coord IS NULL, 0D, latitude)",
        longitude="IF(record.object.coord IS NULL, 0D, longitude)",
        weather_description="IF(size(record.object.weather) > 0, record.object.weather[0].description, 'unknown')",
    ).drop("record")


def parse_pollution(polls: DataFrame) -> DataFrame:
    """Add the first measurement's fields, the AQI mapped from its level, and the `usable` flag."""
    return with_columns(
        _with_numeric_fields(polls, POLLUTION_BODY_SCHEMA, POLLUTION_NUMERIC_FIELDS),
        usable=f"usable AND {_extract_value('list[0]')} IS NOT NULL",
        aqi=lookup("aqi_level", AQI_BY_LEVEL, default="IF(aqi_level IS NULL, NULL, 0)"),
    ).drop("record")


def parse_secondary(fetches: DataFrame) -> DataFrame:
    """Add the secondary source's PM2.5 and PM10 values. Empty or malformed responses are kept, with null values."""
    parsed_df = with_columns(
        fetches, record=json.parse_record("body", SECONDARY_BODY_SCHEMA)
    )
    is_well_formed = json.is_json_object("record")
    values = {
        name: f"IF({is_well_formed}, {_extract_value(path)}, NULL)"
        for name, (path, _) in SECONDARY_NUMERIC_FIELDS.items()
    }
    return with_columns(parsed_df, **values).drop("body", "record")


def _extract_value(path: str) -> str:
    """Build SQL that extracts the parsed value at `path`. Indexing an empty array returns null instead of failing."""
    array, is_indexed, suffix = f"record.object.{path}".partition("[0]")
    return f"get({array}, 0){suffix}" if is_indexed else array


def _with_numeric_fields(
    responses: DataFrame, body_schema: Schema, numeric_fields: NumericFields
) -> DataFrame:
    """Add the numeric fields and `usable`, which is true if the body is well-formed and none has the wrong type."""
    parsed_df = with_columns_no_pushdown(
        responses, strict=json.parse_record("body", body_schema)
    )
    return with_columns(
        with_columns_no_pushdown(
            parsed_df, record=json.with_lenient_arrays("strict", body_schema)
        ).drop("body", "strict"),
        **{name: _extract_value(path) for name, (path, _) in numeric_fields.items()},
        usable=f"{json.is_json_object('record')} AND {json.has_valid_numbers('record', numeric_fields.values())}",
    )
