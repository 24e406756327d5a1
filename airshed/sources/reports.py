"""Encode and decode cross-city report messages. Page 0 is a fixed-size header; city entries start at page 1."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from airshed.functions import json
from airshed.plans.frames import (
    with_columns,
    with_columns_no_pushdown,
    project,
    union_by_name,
    aggregate_by,
)
from airshed.schemas import (
    NETWORK_STATS_FIELDS,
    REPORT_CITY_SCHEMA,
    REPORT_HEADER_SCHEMA,
    Schema,
)
from airshed.sources.topics import REPORT_TOPIC

REPORT_KEY = "cross-city"
CITIES_PER_PAGE = 1_000

_TOP_LEVEL_FIELDS = {
    name: data_type
    for name, data_type in REPORT_HEADER_SCHEMA.items()
    if name not in NETWORK_STATS_FIELDS
}


class ReportMetadata(NamedTuple):
    """Metadata shared by a report's messages: the ID and timestamp of its latest reading, and the city count."""

    reading_id: int
    received_micros: int
    city_count: int


def build_report_messages(
    header: DataFrame,
    cities: DataFrame,
    metadata: ReportMetadata,
    page_size: int = CITIES_PER_PAGE,
) -> DataFrame:
    """Build the messages for one report, with cities paginated by rank. The format is the same for any network."""
    pagination = {
        "page": "page",
        "pageCount": str(-(-metadata.city_count // page_size)),
    }
    cities_expr = f"sort_array(collect_list(struct(city_rank, {json.wire_struct(REPORT_CITY_SCHEMA)} AS entry))).entry"
    pages = aggregate_by(
        cities, [f"(city_rank - 1) DIV {page_size} + 1 AS page"], cities=cities_expr
    )
    header_fields = {
        "timestamp": "received_at",
        "networkStats": json.wire_struct(NETWORK_STATS_FIELDS),
        **pagination,
        "page": "0",
    }
    header_page = project(
        header, payload=json.to_payload(_TOP_LEVEL_FIELDS, **header_fields)
    )
    return project(
        union_by_name(
            header_page,
            project(pages, payload=json.to_payload(["cities"], **pagination)),
        ),
        "payload",
        message_id=f"{metadata.reading_id}L",
        received_at=f"timestamp_micros({metadata.received_micros})",
        message_key=f"'{REPORT_KEY}'",
        topic=f"'{REPORT_TOPIC}'",
    )


def decode_reports(messages: DataFrame) -> DataFrame:
    """Decode each published report's header into `message_id` and the `REPORT_HEADER_SCHEMA` columns."""
    headers = _decode_messages(
        messages,
        {**_TOP_LEVEL_FIELDS, "network_stats": json.struct_type(NETWORK_STATS_FIELDS)},
    ).where("page = 0")
    stats = {
        name: f"network_stats.{json.wire_name(name)}" for name in NETWORK_STATS_FIELDS
    }
    return project(with_columns(headers, **stats), "message_id", *REPORT_HEADER_SCHEMA)


def decode_report_cities(messages: DataFrame) -> DataFrame:
    """Decode each published report's city entries into `message_id` and the `REPORT_CITY_SCHEMA` columns."""
    pages = _decode_messages(
        messages, {"cities": f"array<{json.struct_type(REPORT_CITY_SCHEMA)}>"}
    )
    return pages.selectExpr("message_id", "inline(cities)").toDF(
        "message_id", *REPORT_CITY_SCHEMA
    )


def get_latest_report(messages: DataFrame) -> DataFrame:
    """Return the messages of the report that covers the latest reading."""
    return messages.where(
        messages["message_id"]
        == aggregate_by(messages, newest="max(message_id)").scalar()
    )


def _decode_messages(messages: DataFrame, schema: Schema) -> DataFrame:
    schema = {"page": "int", **schema}
    parsed_df = with_columns_no_pushdown(
        messages, record=json.parse_record("payload", schema)
    )
    return project(
        parsed_df,
        "message_id",
        **{name: json.record_field("record", name) for name in schema},
    )
