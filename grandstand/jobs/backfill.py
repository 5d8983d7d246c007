"""Backfill window counts from exported files or incremental loads of stored reactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.operators.counts import (
    Windows,
    count_windows,
    reported_counts,
    with_text_bounds,
)
from grandstand.operators.events import explode_envelopes, timed_events, with_envelope
from grandstand.session import cached
from grandstand.sinks.tables import KeyedTable, SnapshotTable

FILE_TIME_FORMATS = ("standard", "plain")


def backfill_files(
    files: DataFrame,
    counts: SnapshotTable,
    quarantine: SnapshotTable,
    formats: Sequence[str] = FILE_TIME_FORMATS,
    windows: Windows = Windows(),
) -> DataFrame:
    """Overwrite ``counts`` with the window counts from ``files``, and list malformed files in ``quarantine``.

    ``files`` has one whole file per row. A truncated file yields no events, so it
    can be re-exported without double-counting the events before the truncation.
    """
    with cached(
        with_envelope(files, "file_text", with_user=False).drop("file_text")
    ) as parsed:
        quarantine.replace(parsed.filter(F.isnull("envelope")).select("file_name"))
        events = timed_events(explode_envelopes(parsed), formats)
        return counts.replace(with_text_bounds(reported_counts(events, windows)))


def load_window_counts(
    reactions: DataFrame, load_id: str, counts: KeyedTable, windows: Windows = Windows()
) -> None:
    """Merge one load of reactions into a ``window_count_table``. Idempotent per ``load_id``."""
    counts.merge(count_windows(timed_events(reactions), windows), load_id)
