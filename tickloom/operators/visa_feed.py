"""Flatten polled visa responses into messages, and decode messages into the declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    left,
    length,
    lit,
    map_contains_key,
    map_filter,
    posexplode,
    regexp_count,
    replace,
    size,
    substr,
    to_json,
    when,
)

from tickloom.functions.parsing import parse_date
from tickloom.functions.payloads import (
    amount_value,
    extract_list_objects,
    object_entries,
    parse_object,
    payload_text,
    json_value_types,
)
from tickloom.operators.rows import evaluate_once, filter_rejected
from tickloom.schemas import VISA_FIELDS


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response's `symbol` and JSON `records` (non-objects become null), with a `reason` if it has none."""
    fields = {"symbol": "string", "data": "array<string>"}
    records = col("response.data")
    rejection_reason = (
        when(col("response").isNull(), "unparsable")
        .when(records.isNull(), "no_data")
        .when(size(records) == 0, "empty")
    )
    return evaluate_once(
        responses, response=parse_object(col("payload"), fields)
    ).select(
        "response_id",
        "fetched_at",
        "response.symbol",
        extract_list_objects(col("payload"), "data", records).alias("records"),
        rejection_reason.alias("reason"),
    )


def filter_empty_responses(parsed: DataFrame) -> DataFrame:
    """Return the parsed responses that contain no records."""
    return filter_rejected(parsed).drop("records")


def build_visa_messages(parsed: DataFrame) -> DataFrame:
    """Build one flat JSON message per record, keeping all keys and defaulting `company` to the response's symbol.

    The company is inserted directly into the record's JSON string, so no other value is re-serialized.
    """
    record = coalesce("record", lit("{}"))
    entries = col("entries")
    company_key = '"company":'
    company_suffix = substr(to_json(create_map(lit("company"), "symbol")), lit(2))
    has_single_company_key = map_contains_key(entries, "company") & (
        regexp_count(record, lit(company_key)) == 1
    )
    message = (
        when(entries["company"].isNotNull(), record)
        .when(
            has_single_company_key,
            replace(
                record, lit(f"{company_key}null"), _strip_closing_brace(company_suffix)
            ),
        )
        .when(record == "{}", concat(lit("{"), company_suffix))
        .otherwise(concat(_strip_closing_brace(record), lit(","), company_suffix))
    )
    return evaluate_once(
        _explode_records(parsed),
        entries=object_entries(when(record.contains(company_key), record)),
    ).select(
        col("symbol").alias("key"),
        message.alias("value"),
        col("fetched_at").alias("sent_at"),
        col("response_id").alias("origin_id"),
        "item_no",
    )


def summarize_messages(records: DataFrame) -> DataFrame:
    """Add the identifying fields of published messages as raw strings, and `filled_keys`, the non-null field count."""
    entries = col("entries")
    keys = ("company", "caseNumber", "caseStatus", "jobTitle", "receivedDate")
    return evaluate_once(
        records, entries=object_entries(payload_text(col("payload")))
    ).select(
        *records.columns,
        *(entries[key].alias(VISA_FIELDS[key][0]) for key in keys),
        size(map_filter(entries, lambda _, value: value.isNotNull())).alias(
            "filled_keys"
        ),
    )


def decode_visa_records(records: DataFrame) -> DataFrame:
    """Add `arrived_at`, the declared schema's columns, and a rejection `reason` to each record.

    Only payloads that are not JSON objects are rejected. An invalid value nulls only its own column.
    """
    raw_types = {
        key: "variant" if data_type == "double" else "string"
        for key, (_, data_type) in VISA_FIELDS.items()
    }
    record = parse_object(payload_text(col("payload")), raw_types, single_quotes=True)
    return evaluate_once(records, record=record).select(
        *records.columns,
        col("broker_time").alias("arrived_at"),
        *(
            _cast_field(col("record")[key], data_type).alias(name)
            for key, (name, data_type) in VISA_FIELDS.items()
        ),
        when(col("record").isNull(), "unparsable").alias("reason"),
    )


def filter_requested_records(parsed: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep records whose response is for a requested company and whose filing date is in one of its date ranges."""
    matched_responses = parsed.join(
        requests, parsed["symbol"] == requests["company"], "left_semi"
    )
    fields = dict.fromkeys(
        ("company", "receivedDate", "caseNumber", "jobTitle"), "string"
    )
    records = evaluate_once(
        _explode_records(matched_responses), fields=parse_object(col("record"), fields)
    )
    dated_records = evaluate_once(
        records, received_date=parse_date(col("fields.receivedDate"))
    )
    join_condition = (col("symbol") == col("company")) & col("received_date").between(
        col("date_from"), col("date_to")
    )
    return dated_records.join(requests, join_condition, "left_semi").select(
        "response_id",
        "item_no",
        coalesce("fields.company", "symbol").alias("company"),
        "received_date",
        col("fields.caseNumber").alias("case_number"),
        col("fields.jobTitle").alias("job_title"),
    )


def detect_schema_drift(parsed: DataFrame) -> DataFrame:
    """Count records per observed field and value type, flagging whether the field is in the declared schema."""
    return (
        _explode_records(parsed)
        .select(
            "fetched_at",
            explode(json_value_types(col("record"))).alias("field_name", "value_kind"),
        )
        .groupBy("field_name", "value_kind")
        .agg(
            col("field_name").isin(list(VISA_FIELDS)).alias("declared"),
            count("*").alias("records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _explode_records(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "response_id",
        "fetched_at",
        "symbol",
        posexplode("records").alias("item_no", "record"),
    )


def _strip_closing_brace(text: Column) -> Column:
    return left(text, length(text) - 1)


def _cast_field(raw: Column, data_type: str) -> Column:
    if data_type == "date":
        return parse_date(raw)
    return amount_value(raw) if data_type == "double" else raw
