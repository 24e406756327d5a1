"""Explicit schemas for the records passed between jobs. Schema inference is never used."""

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def select_fields(schema: Schema, *names: str) -> Schema:
    return {name: schema[name] for name in names}


POSITION_FIELDS = {"latitude": "double", "longitude": "double"}

WEATHER_FIELDS = {
    "temperature": "double",
    "humidity": "int",
    "pressure": "int",
    "wind_speed": "double",
    "cloud_percentage": "int",
    "weather_description": "string",
}

PARTICULATE_FIELDS = {"pm25": "double", "pm10": "double"}

GAS_FIELDS = {"no2": "double", "o3": "double", "so2": "double", "co": "double"}

VALIDATION_FIELDS = {
    "open_aq_pm25": "double",
    "open_aq_pm10": "double",
    "validation_status": "string",
    "data_confidence_score": "double",
}

# Fields reported by a producer, excluding the city and timestamp.
MEASUREMENT_FIELDS = {
    **POSITION_FIELDS,
    **WEATHER_FIELDS,
    "aqi": "int",
    **PARTICULATE_FIELDS,
    **GAS_FIELDS,
    "source_name": "string",
    "api_version": "string",
    **VALIDATION_FIELDS,
}

# Fields of an enriched record, excluding the city and timestamps.
ANALYTICS_FIELDS = {
    **POSITION_FIELDS,
    "aqi": "int",
    **PARTICULATE_FIELDS,
    **WEATHER_FIELDS,
    "baseline_aqi": "double",
    "aqi_deviation_percent": "double",
    "rolling_aqi_average": "double",
    "aqi_trend": "string",
    "anomaly": "boolean",
    "health_score": "double",
    "risk_level": "string",
    "primary_driver": "string",
    "alert_message": "string",
    "recommendation": "string",
    **VALIDATION_FIELDS,
    "aqi_time_change_pct": "double",
}

READING_SCHEMA = {
    "reading_id": "bigint",
    "received_at": "timestamp",
    "city": "string",
    "observed_at": "timestamp",
    **MEASUREMENT_FIELDS,
}

ENRICHED_SCHEMA = {
    "reading_id": "bigint",
    "city_key": "string",
    "city": "string",
    "received_at": "timestamp",
    "observed_at": "timestamp",
    **ANALYTICS_FIELDS,
}

METRICS_RECORD_SCHEMA = {
    "reading_id": "bigint",
    "city_key": "string",
    "recorded_at": "timestamp",
    "record_date": "date",
    **ANALYTICS_FIELDS,
}

ALERT_RECORD_SCHEMA = {
    "reading_id": "bigint",
    "alert_id": "string",
    "city_key": "string",
    "recorded_at": "timestamp",
    "risk_level": "string",
    "message": "string",
    "aqi": "int",
    "health_score": "double",
    "primary_driver": "string",
    "alert_type": "string",
    "alert_state": "string",
}

DAILY_MEASURE_FIELDS = {
    "aqi": "double",
    **PARTICULATE_FIELDS,
    "temperature": "double",
    "humidity": "double",
}

CITY_DAY_SCHEMA = {"city": "string", "obs_date": "date", **DAILY_MEASURE_FIELDS}

BASELINE_SCHEMA = {
    "city_key": "string",
    "city": "string",
    "average_aqi": "double",
    "average_pm25": "double",
    "average_pm10": "double",
    "min_aqi": "double",
    "max_aqi": "double",
    "record_count": "bigint",
    "average_temperature": "double",
    "average_humidity": "double",
}

NETWORK_STATS_FIELDS = {
    "avg_aqi": "double",
    "avg_health_score": "double",
    "avg_pm25": "double",
    "aqi_spread": "double",
    "trend_consensus": "string",
}

REPORT_SCHEMA = {
    "city_count": "bigint",
    **NETWORK_STATS_FIELDS,
    "regional_event": "boolean",
    "anomalous_cities": "array<string>",
    "high_risk_cities": "array<string>",
    "worst_city": "string",
    "best_city": "string",
    "pair_count": "bigint",
    "insight": "string",
}

# A published report consists of a fixed-size header and one entry per city.
REPORT_HEADER_SCHEMA = {
    **{
        name: data_type
        for name, data_type in REPORT_SCHEMA.items()
        if name not in ("anomalous_cities", "high_risk_cities", "insight")
    },
    "anomalous_count": "bigint",
    "high_risk_count": "bigint",
    "worst_score": "int",
    "best_score": "int",
    "pair": "struct<city1: string, city2: string, direction: string>",
    "summary": "string",
}

REPORT_CITY_SCHEMA = {
    "city_key": "string",
    "city_rank": "bigint",
    **select_fields(
        ENRICHED_SCHEMA, "city", "health_score", "aqi", "risk_level", "anomaly"
    ),
    "direction": "string",
    "delta": "bigint",
}

MESSAGE_SCHEMA = {
    "message_id": "bigint",
    "received_at": "timestamp",
    "message_key": "string",
    "payload": "string",
}

POLL_SCHEMA = {
    "poll_id": "bigint",
    "city": "string",
    **POSITION_FIELDS,
    "fetched_at": "timestamp",
    "body": "string",
}

FETCH_SCHEMA = {
    "fetch_id": "bigint",
    **POSITION_FIELDS,
    "fetched_at": "timestamp",
    "body": "string",
}

INPUT_TABLE_SCHEMAS = {
    "cities": {"city_id": "bigint", "city": "string", **POSITION_FIELDS},
    "readings": READING_SCHEMA,
    "reading_messages": MESSAGE_SCHEMA,
    "weather_polls": POLL_SCHEMA,
    "pollution_polls": POLL_SCHEMA,
    "secondary_fetches": FETCH_SCHEMA,
    "city_days": CITY_DAY_SCHEMA,
    "history_files": {"file_id": "bigint", "file_name": "string", "csv_text": "string"},
    "observations": {
        "observation_id": "bigint",
        "city": "string",
        "current_aqi": "double",
        "current_pm25": "double",
        "current_pm10": "double",
    },
    "api_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "endpoint": "string",
        "city_text": "string",
        "time_range": "string",
    },
    "viewer_positions": {
        "position_id": "bigint",
        "located_at": "timestamp",
        **POSITION_FIELDS,
    },
    "sensor_checks": {
        "check_id": "bigint",
        "reading_id": "bigint",
        "checked_at": "timestamp",
        "verdict": "string",
    },
}
