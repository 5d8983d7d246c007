"""Fault injection drill for the count export's recovery from a partial write."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from grandstand.session import register_pickle_by_value
from grandstand.sinks.writers import ExportSink, JsonLinesWriter
from grandstand.streaming.counting import start_count_export
from grandstand.streaming.runner import RunConfig

log = logging.getLogger(__name__)

INJECTED_FAILURE_MESSAGE = "Write failed on purpose, as a recovery drill"


class FailingWriter(JsonLinesWriter):
    """Fails after writing its first row."""

    def write(self, row: dict) -> None:
        super().write(row)
        raise OSError(INJECTED_FAILURE_MESSAGE)


def run_export_recovery_drill(
    events: DataFrame, sink: ExportSink, run: RunConfig
) -> None:
    """Export the counts of ``events`` with a failing writer, then restart the job with the real writer.

    Afterwards ``sink`` must contain each count exactly once. Any failure other than the injected one is re-raised.
    """
    register_pickle_by_value(__name__)
    try:
        start_count_export(
            events, ExportSink(sink.path, FailingWriter), run
        ).awaitTermination()
    except StreamingQueryException as exc:
        if INJECTED_FAILURE_MESSAGE not in str(exc):
            raise
        log.info("The export failed as planned; restarting it")
    start_count_export(events, sink, run).awaitTermination()
