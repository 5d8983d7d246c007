"""Export rows through a caller-supplied writer, committing each batch atomically."""

import json
from collections.abc import Callable, Iterator
from contextlib import closing
from itertools import chain
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from grandstand.folders import Folder, OwnFolder
from grandstand.session import register_pickle_by_value
from grandstand.sinks.tables import validate_label, force_evaluation


class RowWriter(Protocol):
    """Interface for writing rows, given as dicts, to a single output file."""

    def write(self, row: dict) -> None: ...

    def close(self) -> None: ...


class JsonLinesWriter:
    """A ``RowWriter`` that writes JSON Lines to any file system supported by Arrow."""

    def __init__(self, path: str):
        file_system, file_path = fs.FileSystem.from_uri(path.removeprefix("file:"))
        self._stream = file_system.open_output_stream(file_path, buffer_size=1 << 16)

    def write(self, row: dict) -> None:
        self._stream.write(
            json.dumps(row, ensure_ascii=False, separators=(",", ":")).encode() + b"\n"
        )

    def close(self) -> None:
        self._stream.close()


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    open_writer: Callable[[str], RowWriter],
    folder: str,
) -> Iterator[pa.RecordBatch]:
    """Write a non-empty partition to a file unique to this task attempt and yield the file name."""
    rows = (row for batch in batches for row in batch.to_pylist())
    first_row = next(rows, None)
    if first_row is None:
        return
    task_context = TaskContext.get()
    file_name = f"part-{task_context.partitionId():05d}-{task_context.taskAttemptId()}"
    with closing(open_writer(f"{folder}/{file_name}")) as writer:
        for row in chain([first_row], rows):
            writer.write(row)
    yield pa.record_batch({"name": [file_name]})


class ExportSink:
    """A file sink that opens one caller-supplied writer per non-empty partition of each batch.

    ``open_writer(path)`` runs on the executors. Each task attempt writes its own hidden staging file.
    Only files from the attempts that Spark accepted are committed, and only after the whole batch
    succeeds. A writer error fails the batch.
    """

    def __init__(
        self, path: str, open_writer: Callable[[str], RowWriter] = JsonLinesWriter
    ):
        self.path = path
        self._open_writer = open_writer

    def append(self, df: DataFrame, label: str) -> None:
        """Export ``df``, skipping the write if ``label`` is already committed."""
        root = Folder(df.sparkSession, self.path)
        if (root / validate_label(label)).exists():
            force_evaluation(df)
            return
        register_pickle_by_value(__name__)
        with root.publishing(label) as staging_dir:
            attempts_dir = OwnFolder(staging_dir)
            open_writer = self._open_writer
            folder = attempts_dir.path
            written_files = df.mapInArrow(
                lambda batches: _write_partition(batches, open_writer, folder),
                "name string",
            )
            for (file_name,) in written_files.collect():
                (attempts_dir / file_name).move_to(staging_dir / file_name)
            attempts_dir.discard()
