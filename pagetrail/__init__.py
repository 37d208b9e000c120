"""Spark jobs that replay scroll and click events on single-page sites and audit their markup."""

__version__ = "0.2.0"
