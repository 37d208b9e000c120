"""Jobs that ingest raw beacon lines into the typed interaction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from pagetrail.functions.columns import select_result_columns
from pagetrail.sources import beacons
from pagetrail.sources.parts import PART_COLUMN, AppendTable
from pagetrail.sources.runs import Run
from pagetrail.sources.schemas import SCHEMAS, VISIT_KEYS
from pagetrail.sources.scratch import materialize
from pagetrail.sources.tables import read_table


def beacon_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each raw line with its status: ``accepted``, ``repeat`` (duplicate) or ``rejected``.

    Writes accepted events to ``interactions.parquet``, and rejected lines with their payload and
    rejection reason to ``quarantine``.
    """
    run = Run(spark, data_dir, out_dir)
    parsed_df = beacons.parse_beacons(run.read("beacons"))
    accepted_df = materialize(beacons.get_first_arrivals(parsed_df))
    run.write("interactions.parquet", accepted_df.drop("line_id"))
    run.write("quarantine", beacons.get_rejected_lines(parsed_df))

    status = (
        when(~beacons.is_valid(), "rejected")
        .when(col("first"), "accepted")
        .otherwise("repeat")
    )
    lines_df = parsed_df.join(
        accepted_df.select("line_id", lit(True).alias("first")), "line_id", "left"
    )
    return select_result_columns(
        lines_df, "line_id", status.alias("status"), "reason", *beacons.EVENT_FIELDS
    )


def beacon_log_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new beacon lines into the log and return it with one row per event.

    The first run copies the existing log to ``log`` as part 0. Every run then appends the events
    not yet stored as a new part, so nothing is rewritten and rerunning with the same or additional
    lines is always safe. The merge is insert-only: stored events are never updated.
    """
    run = Run(spark, data_dir, out_dir)
    original_df = run.read("interactions")
    log_table = AppendTable(run.publish("log"), SCHEMAS["interactions"])
    log_table.append(0, original_df.distinct())

    parsed_df = beacons.parse_beacons(read_table(spark, data_dir, "beacons"))
    log_table.append(
        log_table.numbers()[-1] + 1,
        beacons.find_new_events(parsed_df, log_table.read()),
    )

    is_new = (col(PART_COLUMN) > 0).alias("is_new")
    merged_df = log_table.read_parts(log_table.numbers())
    return select_result_columns(
        merged_df,
        "event_id",
        "ts",
        *VISIT_KEYS,
        "action",
        "viewport_w",
        "received_at",
        is_new
    )
