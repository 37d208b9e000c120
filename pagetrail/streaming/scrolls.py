"""Streaming jobs that match scrolls to page sections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit, struct

from pagetrail.functions.columns import select_result_columns, explode_structs
from pagetrail.functions.events import is_late
from pagetrail.functions.times import utc_hour
from pagetrail.operators.edges import interval_edges, get_latest_scrolls
from pagetrail.operators.flags import threshold_flags
from pagetrail.operators.intervals import (
    interval_match,
    section_ord_or_sentinel,
    build_section_spans,
)
from pagetrail.operators.log import scrolls_of
from pagetrail.plans.cuts import find_hot_groups
from pagetrail.plans.joins import SALT_COLUMN, add_salt
from pagetrail.plans.sizes import is_broadcastable
from pagetrail.sources.buckets import BucketedTable
from pagetrail.sources.parts import AppendTable
from pagetrail.sources.schemas import VISIT_KEYS
from pagetrail.sources.scratch import materialize, resolve_output_folder
from pagetrail.sources.tables import read_table
from pagetrail.streaming.feed import Feed, Stream
from pagetrail.streaming.ordering import OrderedBatch, run_in_order

_EDGES_SCHEMA = """
    event_id bigint, section_ord bigint, visitor_id bigint, visit_id bigint,
    section_id string, edge string
"""
_LATEST_SCROLLS_SCHEMA = """
    visitor_id bigint, visit_id bigint, layout_id bigint,
    ts timestamp, event_id bigint, scroll_y double
"""
_TRAFFIC_KEYS = ("hour_start", "section_id")
_TRAFFIC_SCHEMA = (
    "hour_start timestamp, section_id string, scrolls bigint, visitors bigint"
)


def stream_interval_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Tag each incoming scroll with its sections and flags, and append it to ``scroll_sections``.

    Files may arrive in any order, and late events are never dropped. A file with a missing column
    fails the job before an incorrect row is committed. Fix the file and rerun the job.
    """
    spans = build_section_spans(read_table(spark, data_dir, "sections"))
    tagged = tag_scrolls(
        feed.read(spark, data_dir, "interactions", guarded=True), spans
    )
    return tagged.append_to(resolve_output_folder(spark, out_dir), "scroll_sections")


def tag_scrolls(log: Stream, spans: DataFrame) -> Stream:
    """Return a stream with a row per distinct scroll and matching section, or one row if unmatched.

    Event ids are deduplicated in Spark's state store. No watermark is set, as it would drop the
    rows of a delayed file.
    """

    def deduplicate_and_flag(df: DataFrame) -> DataFrame:
        scrolls = scrolls_of(df).select(
            "event_id", "visitor_id", "layout_id", "scroll_y"
        )
        return threshold_flags(scrolls.dropDuplicates(["event_id"]))

    columns = [
        "event_id",
        section_ord_or_sentinel(),
        "visitor_id",
        "section_id",
        "sticky",
        "show_top",
    ]
    matched = _join_sections(log.transform(deduplicate_and_flag), spans, "left")
    return matched.transform(lambda df: select_result_columns(df, *columns))


def stream_interval_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Derive section entries and exits from on-time scrolls and append them to ``edges``."""
    folder = resolve_output_folder(spark, out_dir)
    spans = build_section_spans(read_table(spark, data_dir, "sections"))
    edges = AppendTable(folder / "edges", _EDGES_SCHEMA)
    state_keys = [*VISIT_KEYS, "layout_id"]
    latest_scrolls = BucketedTable(
        folder / "state" / "last_scrolls",
        _LATEST_SCROLLS_SCHEMA,
        state_keys,
        by=VISIT_KEYS,
    )

    def process_batch(batch: OrderedBatch) -> None:
        previous_scrolls = latest_scrolls.matching(batch.events)
        edges.append(
            batch.number, interval_edges(batch.events, spans, earlier=previous_scrolls)
        )
        if not batch.is_last:
            latest_scrolls.upsert(
                batch.number, materialize(get_latest_scrolls(batch.events))
            )

    run_in_order(
        feed.read(spark, data_dir, "interactions").transform(scrolls_of),
        folder,
        process_batch,
    )
    return edges.read()


def stream_section_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, feed: Feed = Feed()
) -> DataFrame:
    """Maintain on-time scroll and visitor counts per hour and section id in ``hourly_traffic``.

    Each match is exploded into one row for its event id and one for its visitor id. These are
    deduplicated in Spark's state store and then counted, so a hot section's work is spread over all
    partitions and a delayed file is still fully counted. A batch rewrites the buckets of the hours
    that it changed.
    """
    folder = resolve_output_folder(spark, out_dir)
    spans = build_section_spans(read_table(spark, data_dir, "sections")).where(
        isnotnull("section_id")
    )
    traffic = BucketedTable(
        folder / "hourly_traffic", _TRAFFIC_SCHEMA, _TRAFFIC_KEYS, ["hour_start"]
    )

    def build_id_struct(id_column: str) -> Column:
        return struct(lit(id_column).alias("kind"), col(id_column).alias("id"))

    def aggregate_traffic(matched: DataFrame) -> DataFrame:
        return (
            matched.withColumn("hour_start", utc_hour("ts"))
            .select(
                *_TRAFFIC_KEYS,
                explode_structs(
                    build_id_struct("event_id"), build_id_struct("visitor_id")
                )
            )
            .dropDuplicates()
            .groupBy(*_TRAFFIC_KEYS)
            .agg(
                count_if(col("kind") == "event_id").alias("scrolls"),
                count_if(col("kind") == "visitor_id").alias("visitors"),
            )
        )

    log = feed.read(spark, data_dir, "interactions")
    matched = _join_sections(
        log.transform(lambda df: scrolls_of(df).where(~is_late())), spans
    )
    matched.transform(aggregate_traffic).run_stateful(
        folder, lambda df, batch_number: traffic.upsert(batch_number, df)
    )
    return traffic.read()


def _join_sections(scrolls: Stream, spans: DataFrame, how: str = "inner") -> Stream:
    """Apply :func:`interval_match` as a stream-static join.

    Stateful queries cannot use AQE to split a hot key. If the sections are too large to broadcast,
    the layouts that are hot in the existing files are salted instead.
    """
    hot_layouts = (
        None
        if is_broadcastable(spans)
        else find_hot_groups(scrolls_of(scrolls.stored()), ["layout_id"])
    )

    def join_spans(df: DataFrame) -> DataFrame:
        if hot_layouts is None:
            return interval_match(df, spans, how=how)
        salted_inputs = add_salt(df, spans, hot_layouts, by="event_id")
        return interval_match(*salted_inputs, on=["layout_id", SALT_COLUMN], how=how)

    return scrolls.transform(join_spans)
