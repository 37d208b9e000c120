"""Batch jobs. Each takes a Spark session and a data directory and returns a DataFrame.

Jobs that write tables also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. In all jobs, duplicate log rows are counted once, a visit is keyed by
``(visitor_id, visit_id)``, and its events are ordered by ``(ts, event_id)``.

A ``.sql`` file next to a job contains the equivalent DuckDB reference query used by the tests.
"""
