"""Parquet table sinks with atomic, idempotent writes.

Each write is staged in a new directory and committed under the caller's *label* with a single rename.
Writes with an existing label are skipped, so it is safe to retry a micro-batch or rerun a load.
Nothing is overwritten in place. Like Spark checkpoints, this requires a file system with atomic
renames. Snapshot and keyed tables do not support concurrent writers.
"""

import re
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession

from grandstand.folders import Folder, OwnFolder
from grandstand.session import create_local_df

# Seconds to retain a superseded version so that in-flight reads can finish.
RETENTION_SETTING = "spark.grandstand.retainSeconds"
DEFAULT_RETENTION_SECONDS = 600

_COMPACTION_PREFIX = "compacted-from-"
_VERSIONS_PER_COMPACTION = 8


def validate_label(label: str) -> str:
    """Validate and return ``label``, rejecting path traversal and hidden directory names."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", label):
        raise ValueError(f"A label must be a plain folder name, not {label!r}")
    return label


def force_evaluation(df: DataFrame) -> None:
    """Evaluate ``df`` with a no-op write. A retried micro-batch commits its state only if it is consumed."""
    df.write.format("noop").mode("append").save()


class AppendTable:
    """An append-only table with one directory per label.

    Empty batches create no directory, except for the first batch when ``record_schema`` is set.
    """

    def __init__(self, path: str, record_schema: bool = True):
        self.path = path
        self._record_schema = record_schema

    def append(
        self, df: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df``, skipping the write if ``label`` is already committed."""
        root = Folder(df.sparkSession, self.path)
        if (root / validate_label(label)).exists():
            force_evaluation(df)
            return
        with root.publishing(label) as staging_dir:
            df.write.mode("append").partitionBy(*partition_by).parquet(staging_dir.path)
            if staging_dir.holds_no_rows() and not (
                self._record_schema and not root.names()
            ):
                staging_dir.discard()
        self._record_schema = False

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Read all rows. If ``schema`` is given and the table does not exist, return an empty DataFrame."""
        if schema and not Folder(spark, self.path).exists():
            return create_local_df(spark, [], schema)
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(self.path, recursiveFileLookup=True)


class _VersionedTable:
    """Base class for tables stored as numbered version directories, such as ``0000000001-label``."""

    def __init__(self, path: str):
        self.path = path
        self._written: list[OwnFolder] = []
        self._superseded_at: dict[str, float] = {}

    def _in_use(self, versions: Sequence[str]) -> Sequence[str]:
        """Return the subset of ``versions`` needed to read the latest table state, oldest first."""
        raise NotImplementedError

    @staticmethod
    def _holds(root: Folder, label: str) -> bool:
        return any(version.partition("-")[2] == label for version in root.names())

    @contextmanager
    def _next_version(self, root: Folder, label: str) -> Iterator[OwnFolder]:
        latest_number = max(
            (int(version.partition("-")[0]) for version in root.names()), default=0
        )
        with root.publishing(
            f"{latest_number + 1:010d}-{validate_label(label)}"
        ) as staging_dir:
            yield staging_dir
        if not staging_dir.discarded:
            self._written.append(staging_dir)

    def superseded(self, spark: SparkSession) -> list[str]:
        """List versions that new readers no longer need, so callers can expire those left by earlier runs."""
        versions = Folder(spark, self.path).names()
        return sorted(set(versions) - set(self._in_use(versions)))

    def sweep(self, spark: SparkSession) -> None:
        """Delete versions written by this instance that have been superseded for ``RETENTION_SETTING`` seconds.

        Labels of deleted versions no longer prevent duplicate writes. This is safe for a stream, which only
        retries its last batch, and that batch is retained. Versions from earlier runs are never deleted.
        """
        if len(self._written) <= 2:
            return
        versions = Folder(spark, self.path).names()
        now = time.monotonic()
        retained = {*versions[-2:], *self._in_use(versions)}
        retention = float(
            spark.conf.get(RETENTION_SETTING, str(DEFAULT_RETENTION_SECONDS))
        )
        for version in self._written:
            if (
                version.name not in retained
                and now - self._superseded_at.setdefault(version.name, now) >= retention
            ):
                version.discard()
                del self._superseded_at[version.name]
        self._written = [version for version in self._written if not version.discarded]


class SnapshotTable(_VersionedTable):
    """A versioned table in which each write is a full snapshot."""

    def _in_use(self, versions: Sequence[str]) -> Sequence[str]:
        return versions[-1:]

    def exists(self, spark: SparkSession) -> bool:
        """Return whether any version has been written."""
        return bool(Folder(spark, self.path).names())

    def replace(
        self, df: DataFrame, label: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as a new snapshot unless ``label`` is already committed, then read back the latest one."""
        root = Folder(df.sparkSession, self.path)
        if label and self._holds(root, label):
            force_evaluation(df)
        else:
            with self._next_version(root, label or uuid.uuid4().hex) as staging_dir:
                df.write.mode("append").partitionBy(*partition_by).parquet(
                    staging_dir.path
                )
        return (
            df.sparkSession.read.schema(df.schema)
            .parquet(self._latest(root))
            .select(*df.columns)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest snapshot."""
        return spark.read.parquet(self._latest(Folder(spark, self.path)))

    def _latest(self, root: Folder) -> str:
        versions = root.names()
        if not versions:
            raise FileNotFoundError(f"No snapshot has been written to {self.path}")
        return f"{root.path}/{versions[-1]}"


class ModelStore(SnapshotTable):
    """Versioned storage for a trained Spark ML model."""

    def save(self, spark: SparkSession, model: MLWritable):
        """Save ``model`` as a new version and return it reloaded from storage."""
        with self._next_version(
            Folder(spark, self.path), uuid.uuid4().hex
        ) as staging_dir:
            model.save(f"{staging_dir.path}/model")
        return self.load(spark, type(model))

    def load(self, spark: SparkSession, model_class: type[MLReadable]):
        """Load the latest version of the model."""
        return model_class.load(f"{self._latest(Folder(spark, self.path))}/model")


class KeyedTable(_VersionedTable):
    """A merge-on-read table. Each merge writes only the changes, which are combined at read time.

    ``combine`` must merge rows and changes into rows of the same schema, regardless of how they are batched.
    The table contains the merged rows that satisfy the ``live`` predicate. Size-tiered compaction combines
    versions of similar size as they accumulate, which limits both read and write amplification.
    """

    def __init__(
        self,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        live: str = "true",
    ):
        super().__init__(path)
        self._schema = schema
        self._combine = combine
        self._live = live

    @staticmethod
    def _first_covered(version: str) -> int:
        number, _, label = version.partition("-")
        return int(
            label.removeprefix(_COMPACTION_PREFIX)
            if label.startswith(_COMPACTION_PREFIX)
            else number
        )

    def _in_use(self, versions: Sequence[str]) -> Sequence[str]:
        active_versions: list[str] = []
        for version in reversed(versions):
            if not active_versions or self._first_covered(
                version
            ) < self._first_covered(active_versions[0]):
                active_versions.insert(0, version)
        return active_versions

    def _combined(self, spark: SparkSession, versions: Sequence[str]) -> DataFrame:
        if not versions:
            return create_local_df(spark, [], self._schema)
        paths = [f"{self.path}/{version}" for version in versions]
        return self._combine(
            spark.read.schema(self._schema).parquet(*paths, recursiveFileLookup=True)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read a snapshot of the current table state. Later merges do not affect the result."""
        return self._combined(
            spark, self._in_use(Folder(spark, self.path).names())
        ).filter(self._live)

    def merge(self, changes: DataFrame, label: str) -> None:
        """Merge ``changes``, skipping the write if ``label`` is already committed."""
        if label.startswith(_COMPACTION_PREFIX):
            raise ValueError(
                f"Labels that start with {_COMPACTION_PREFIX!r} are the table's own"
            )
        root = Folder(changes.sparkSession, self.path)
        if self._holds(root, label):
            force_evaluation(changes)
            return
        with self._next_version(root, label) as staging_dir:
            changes.write.mode("append").parquet(staging_dir.path)
            if staging_dir.holds_no_rows():
                staging_dir.discard()
        self._compact(changes.sparkSession, root)

    def _compact(self, spark: SparkSession, root: Folder) -> None:
        """Compact the latest versions, adding older ones while each is at most twice the total size selected."""
        versions = self._in_use(root.names())
        if len(versions) < _VERSIONS_PER_COMPACTION:
            return
        sizes = [(root / version).size() for version in versions]
        start = len(versions) - 1
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if len(versions) - start >= _VERSIONS_PER_COMPACTION:
            # Keep non-live rows as tombstones until the older versions they mask are compacted too.
            compacted = self._combined(spark, versions[start:]).filter(
                "true" if start else self._live
            )
            with self._next_version(
                root, f"{_COMPACTION_PREFIX}{self._first_covered(versions[start])}"
            ) as staging_dir:
                compacted.write.mode("append").parquet(staging_dir.path)
