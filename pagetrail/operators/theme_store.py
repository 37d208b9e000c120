"""Bucketed table of visitor settings, read and upserted a few visitors at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pagetrail.operators import theme
from pagetrail.sources.buckets import BucketedTable
from pagetrail.sources.folders import Folder
from pagetrail.sources.schemas import SCHEMAS
from pagetrail.sources.scratch import materialize, scratch_scope


class ThemeStore(BucketedTable):
    """``visitor_id, key, value`` rows, bucketed by visitor so a visitor's keys update together.

    >>> store = ThemeStore(Folder(spark, "/live/themes/store"))
    >>> store.restore(todays_visitors)
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(
            folder, SCHEMAS["saved_state"], ["visitor_id", "key"], by=["visitor_id"]
        )

    def restore(self, visitors: DataFrame) -> DataFrame:
        """Run :func:`theme.state_restore`, reading only the buckets for ``visitors``."""
        return theme.state_restore(visitors, self.matching(visitors))

    def snapshot(
        self, update_id: int, writes: DataFrame, order_by: Sequence[str] = ()
    ) -> None:
        """Upsert the latest ``writes`` as update ``update_id``.

        Equivalent to :func:`theme.state_snapshot`, but writes only to the affected buckets.
        """
        updates = theme.flags_to_store_rows(theme.get_latest_writes(writes, order_by))
        if update_id > self.last_update():
            with scratch_scope():
                self.upsert(update_id, materialize(updates))

    def flip(self, update_id: int, toggles: DataFrame) -> None:
        """Toggle the flags once per distinct event in ``toggles``, as update ``update_id``."""
        if update_id > self.last_update():
            with scratch_scope():
                self.snapshot(
                    update_id,
                    theme.compute_toggled_flags(toggles, self.matching(toggles)),
                )
