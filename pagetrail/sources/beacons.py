"""Parses raw event lines against the event log schema, inside the JVM.

Spark's JSON reader is strict about numbers but otherwise lenient: it coerces ``7`` to ``"7"``,
accepts a bare date as a timestamp and ignores anything after the first object. String fields are
therefore read as variants, which preserve their JSON type, and the payload is wrapped in sentinels.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    regexp_count,
    regexp_replace,
    schema_of_variant,
    struct,
    translate,
    when,
    xxhash64,
)

from pagetrail.functions.columns import evaluate_once, null_to_false
from pagetrail.functions.payloads import normalize_json_object
from pagetrail.plans.joins import semi_join_with_pushdown
from pagetrail.plans.sizes import ensure_parallelism
from pagetrail.sources.scratch import materialize
from pagetrail.sources.tables import table_schema

EVENT_FIELDS = (
    "event_id",
    "ts",
    "visitor_id",
    "visit_id",
    "layout_id",
    "action",
    "target",
    "scroll_y",
    "viewport_w",
)
REQUIRED_FIELDS = ("event_id", "ts", "visitor_id", "visit_id", "action")
ARRIVAL_ORDER = ("received_at", "line_id")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# ISO 8601 with a time zone, in extended format or basic format (no dashes or colons).
_TIMESTAMP_PATTERN = (
    r"^(?=\d{8}T|\d{4}-\d\d-)(\d{4})-?(\d\d)-?(\d\d)"
    r"T(\d\d)(:?)(\d\d)(?:\5(\d\d(?:[.,]\d+)?))?(Z|[+-]\d\d(?::?\d\d)?)\z"
)
_NOT_AN_OBJECT_REASON = "not one JSON object"


def parse_beacons(raw_df: DataFrame) -> DataFrame:
    """Parse and materialize each line as event columns or a rejection ``reason``.

    Invalid lines have all-null event columns and are the only ones that keep their ``payload``.
    Lines that may only have exceeded a Spark parser limit are normalized in Python and reparsed.
    """
    parsed_df = materialize(
        _parse(ensure_parallelism(raw_df).withColumn("received", col("payload")))
    )
    retry_df = parsed_df.where(_may_exceed_limits()).withColumnRenamed(
        "payload", "received"
    )
    if retry_df.count() == 0:
        return parsed_df

    @arrow_udf("string")
    def normalize_payloads(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [normalize_json_object(line, EVENT_FIELDS) for line in payloads.to_pylist()]
        )

    reparsed_df = materialize(
        _parse(retry_df.withColumn("payload", normalize_payloads("received")))
    )
    return parsed_df.where(~_may_exceed_limits()).union(reparsed_df)


def is_valid() -> Column:
    return col("reason").isNull()


def get_first_arrivals(parsed_df: DataFrame) -> DataFrame:
    """Return the earliest valid line for each event, in the log schema plus ``line_id``.

    Unlike a window, an aggregation deduplicates bursts of resent lines before the shuffle.
    """
    record = struct(*table_schema("interactions").names, "line_id")
    first_record = min_by(record, struct(*ARRIVAL_ORDER)).alias("first")
    return (
        parsed_df.where(is_valid())
        .groupBy("event_id")
        .agg(first_record)
        .select("first.*")
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(~is_valid()).select(
        "line_id", "received_at", "payload", "reason"
    )


def find_new_events(parsed_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return the events from :func:`get_first_arrivals` that are not already in ``log_df``.

    The event ID ranges are pushed down to the scan, so Parquet skips unrelated row groups.
    """
    existing_ids_df = semi_join_with_pushdown(
        log_df.select("event_id"), parsed_df, ["event_id"]
    )
    return get_first_arrivals(parsed_df).join(existing_ids_df, "event_id", "left_anti")


def _parse(raw_df: DataFrame) -> DataFrame:
    """Parse each ``payload``. Invalid lines keep the original text from ``received``."""
    fields = {name: _get_wrapped_element(1)[name] for name in EVENT_FIELDS}
    fields |= {
        "action": _variant_to_string(fields["action"]),
        "ts": _parse_timestamp(_variant_to_string(fields["ts"])),
    }
    validated_df = (
        raw_df.withColumn("json", evaluate_once(_parsed_payload()))
        .withColumns(fields)
        .withColumn("reason", evaluate_once(_rejection_reason()))
    )
    event_columns = [when(is_valid(), col(name)).alias(name) for name in EVENT_FIELDS]
    payload = when(~is_valid(), col("received")).alias("payload")
    return validated_df.select(
        "line_id", "received_at", payload, "reason", *event_columns
    )


def _may_exceed_limits() -> Column:
    """Flag rejected lines that may have exceeded a JSON parser limit.

    The limits are 1,000 nesting levels, 1,000-digit numbers and 50,000-character field names.
    """
    is_deep = regexp_count("payload", lit(r"[\[{]")) > 900
    is_long = (octet_length("payload") > 50_000) | col("payload").rlike(r"\d{300}")
    return col("reason").eqNullSafe(_NOT_AN_OBJECT_REASON) & (is_deep | is_long)


def _payload_sentinel() -> Column:
    """Return a sentinel hashed from the payload, so the payload cannot feasibly spoof it."""
    return xxhash64("payload").cast("string")


def _parsed_payload() -> Column:
    """Parse the sentinel-wrapped payload into ``fenced``, setting ``corrupt`` on any parse error."""
    field_types = {
        field.name: field.dataType.simpleString()
        for field in table_schema("interactions")
    }
    field_types |= {"ts": "variant", "action": "variant"}
    fields_ddl = ", ".join(f"{name} {field_types[name]}" for name in EVENT_FIELDS)
    sentinel = concat(lit('{"_marker":'), _payload_sentinel(), lit("}"))
    wrapped_json = concat(
        lit('{"fenced":['), concat_ws(",", sentinel, "payload", sentinel), lit("]}")
    )
    schema = f"fenced array<struct<{fields_ddl}, _marker string>>, corrupt string"
    return from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)


def _get_wrapped_element(index: int) -> Column:
    return get("json.fenced", index)


def _variant_to_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def _parse_timestamp(text: Column) -> Column:
    extended = regexp_replace(text, _TIMESTAMP_PATTERN, "$1-$2-$3T$4:$6:$7$8")
    with_seconds = regexp_replace(extended, ":(?=[Z+-])", ":00")
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        translate(with_seconds, ",", ".").try_cast("timestamp"),
    )


def _rejection_reason() -> Column:
    # Both sentinels are at their expected indexes only if they enclose exactly one complete value.
    is_single_value = null_to_false(
        (_get_wrapped_element(0)["_marker"] == _payload_sentinel())
        & (_get_wrapped_element(2)["_marker"] == _payload_sentinel())
    )
    reason = when(isnull("payload"), "no payload").when(
        ~is_single_value | _get_wrapped_element(1).isNull(), _NOT_AN_OBJECT_REASON
    )
    is_corrupt = isnotnull("json.corrupt")
    for name in EVENT_FIELDS:
        is_present = get_json_object("payload", f"$.{name}").isNotNull()
        if name in REQUIRED_FIELDS:
            field_error = when(is_present, f"{name} is invalid").otherwise(
                f"{name} is missing"
            )
            reason = reason.when(isnull(name), field_error)
        else:
            reason = reason.when(
                is_corrupt & isnull(name) & is_present, f"{name} is invalid"
            )
    return reason.when(is_corrupt, "a field is invalid")
