"""Explicit schemas for every record the jobs read or write. Schema inference is never used."""

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


TRADE_FRAME_SCHEMA = {
    "frame_id": "bigint",
    "received_at": "timestamp",
    "payload": "string",
}

TOPIC_RECORD_SCHEMA = {
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "broker_time": "timestamp",
    "payload": "binary",
}

FILE_LINE_SCHEMA = {
    "folder": "string",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}
LINE_KEY = ("folder", "file_name", "line_no")

TICK_SCHEMA = {
    "symbol": "string",
    "last_px": "double",
    "trade_time": "timestamp",
    "volume": "double",
    "conditions": "string",
    "message_type": "string",
    "sys_time": "timestamp",
    "msg_offset": "bigint",
}

# Columns of a tick archive file, in header order. Timestamps are UTC strings.
TICK_FILE_SCHEMA = {
    "symbol": "string",
    "last_px": "double",
    "timestamp": "string",
    "volume": "double",
    "condition": "string",
    "message_type": "string",
    "sys_timestamp": "string",
    "offset": "bigint",
}

BAR_SCHEMA = {
    "ts": "timestamp",
    "symbol": "string",
    "volume": "double",
    "open_px": "double",
    "high_px": "double",
    "low_px": "double",
    "close_px": "double",
}
BAR_PRICE_COLUMNS = ("open_px", "high_px", "low_px", "close_px")
BAR_NUMERIC_COLUMNS = ("volume", *BAR_PRICE_COLUMNS)

VISA_RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "fetched_at": "timestamp",
    "payload": "string",
}

VISA_REQUEST_SCHEMA = {"company": "string", "date_from": "date", "date_to": "date"}

# Maps each declared key in the visa feed to its (column name, data type).
VISA_FIELDS = {
    "company": ("company", "string"),
    "year": ("filing_year", "string"),
    "quarter": ("filing_quarter", "string"),
    "symbol": ("symbol", "string"),
    "caseNumber": ("case_number", "string"),
    "caseStatus": ("case_status", "string"),
    "receivedDate": ("received_date", "date"),
    "visaClass": ("visa_class", "string"),
    "jobTitle": ("job_title", "string"),
    "socCode": ("soc_code", "string"),
    "fullTimePosition": ("full_time_position", "string"),
    "beginDate": ("begin_date", "date"),
    "endDate": ("end_date", "date"),
    "employerName": ("employer_name", "string"),
    "worksiteAddress": ("worksite_address", "string"),
    "worksiteCity": ("worksite_city", "string"),
    "worksiteCounty": ("worksite_county", "string"),
    "worksiteState": ("worksite_state", "string"),
    "worksitePostalCode": ("worksite_postal_code", "string"),
    "wageRangeFrom": ("wage_range_from", "double"),
    "wageRangeTo": ("wage_range_to", "double"),
    "wageUnitOfPay": ("wage_unit_of_pay", "string"),
    "wageLevel": ("wage_level", "string"),
    "h1bDependent": ("h1b_dependent", "string"),
}
VISA_RECORD_SCHEMA = dict(VISA_FIELDS.values())
VISA_APPLICATION_SCHEMA = {
    "record_id": "bigint",
    "arrived_at": "timestamp",
    **VISA_RECORD_SCHEMA,
}

WAGE_WINDOW_SCHEMA = {
    "job_title": "string",
    "window_end": "timestamp",
    "average_lower_bound": "double",
    "records": "bigint",
    "wages": "bigint",
}
