"""Ingestion, data quality, compaction and sampling jobs for the interaction log."""

from pagetrail.jobs.log.ingest import beacon_ingest, beacon_log_merge
from pagetrail.jobs.log.quality import approx_heavy_visitors, log_quality_report
from pagetrail.jobs.log.reduction import scroll_log_compaction, visitor_history_sample

__all__ = [
    "approx_heavy_visitors",
    "beacon_ingest",
    "beacon_log_merge",
    "log_quality_report",
    "scroll_log_compaction",
    "visitor_history_sample",
]
