"""Visit-level aggregation jobs."""

from pagetrail.jobs.visits.summaries import overlapping_visits, visit_summary

__all__ = ["overlapping_visits", "visit_summary"]
