"""Read a log through consumer groups whose offsets are stored in an offset commit table.

The table is the single source of truth for group offsets. Lag reports can therefore monitor these consumers, adding a
row rewinds a group, and a stream can resume from a batch run. Any number of groups share one read of the log.

Each batch uses a two-phase commit: stage the offsets, write the messages, then publish the offsets. An interrupted
consumer finds the staged commits on restart and completes the same offset range under the same label.
"""

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grandstand.folders import Folder
from grandstand.operators.offsets import (
    latest_positions,
    min_group_positions,
    unread_by_group,
)
from grandstand.plans.joins import join_lookup, replicate
from grandstand.schemas import TABLE_SCHEMAS
from grandstand.session import cached, cut_lineage
from grandstand.sinks.tables import AppendTable
from grandstand.sources.logs import MessageLog
from grandstand.streaming.runner import RunConfig, start_foreach_batch

BatchWriter = Callable[[DataFrame, str], None]

_OFFSET_KEY_COLUMNS = ["group_name", "log_partition"]


@dataclass(frozen=True)
class OffsetStore:
    """The offset commit table at ``path``, combined with any ``imported`` external commits."""

    path: str
    imported: DataFrame | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all published and imported commits."""
        stored_commits = AppendTable(self.path).read(
            spark, TABLE_SCHEMAS["offset_commits"]
        )
        return (
            stored_commits
            if self.imported is None
            else stored_commits.unionByName(self.imported)
        )

    def prepare(self, offsets: DataFrame, label: str) -> None:
        """Stage ``offsets`` as commits that are not yet visible to readers."""
        commits = offsets.select(
            *_OFFSET_KEY_COLUMNS,
            "next_offset",
            F.current_timestamp().alias("committed_at"),
        )
        AppendTable(
            self._waiting(offsets.sparkSession).path, record_schema=False
        ).append(commits, label)

    def prepared(self, spark: SparkSession, prefix: str) -> dict[str, DataFrame]:
        """Return the staged, unpublished commits whose label starts with ``prefix``, keyed by label."""
        staging_dir = self._waiting(spark)
        labels = [label for label in staging_dir.names() if label.startswith(prefix)]
        return {
            label: spark.read.parquet((staging_dir / label).path) for label in labels
        }

    def publish(self, spark: SparkSession, label: str) -> None:
        """Make the commits staged under ``label`` visible, if there are any."""
        if (staging_dir := self._waiting(spark) / label).exists():
            staging_dir.move_to(Folder(spark, self.path) / label)

    def _waiting(self, spark: SparkSession) -> Folder:
        return Folder(spark, self.path) / "_prepared"


class Consumer:
    """Reads ``source`` for all ``groups`` (one row per ``group_name``). Run only one instance per ``name`` at a time.

    ``parse`` processes each message once. ``write_batch(df, label)`` receives one copy, with the group's columns, for
    each group that has not consumed it, and must be idempotent per label. A group with no commit for a partition
    reads it from the beginning. Within a partition, messages must be appended in offset order.
    """

    def __init__(
        self,
        name: str,
        source: MessageLog,
        groups: DataFrame,
        commits: OffsetStore,
        parse: Callable[[DataFrame], DataFrame],
        write_batch: BatchWriter,
    ):
        self._name = name
        self._source = source
        self._groups = groups
        self._commits = commits
        self._parse, self._write = parse, write_batch
        self._spark = groups.sparkSession
        self._table = Folder(self._spark, commits.path)

    def positions(self) -> DataFrame:
        """Return each group's ``next_offset`` for every partition where it has a commit."""
        return latest_positions(
            self._commits.read(self._spark).join(
                self._groups, "group_name", "left_semi"
            )
        )

    def join_at_end(self, run: RunConfig) -> None:
        """Commit the log end offset wherever a group has no offset yet, but only for groups that are new to ``run``."""
        groups_table = AppendTable(f"{run.state}/{self._name}-groups")
        label = f"joined-{uuid.uuid4().hex}"
        known_groups = groups_table.read(self._spark, "group_name string")
        new_groups = self._groups.select("group_name").join(
            known_groups, "group_name", "left_anti"
        )
        if not new_groups.isEmpty():
            end_offsets = replicate(self._source.ends(self._spark), new_groups)
            self._commits.prepare(
                end_offsets.join(self.positions(), _OFFSET_KEY_COLUMNS, "left_anti"),
                label,
            )
            self._commits.publish(self._spark, label)
            groups_table.append(new_groups, label)

    def catch_up(self) -> None:
        """Process one batch: the interrupted batch if there is one, otherwise the whole backlog."""
        if not self._finish_interrupted():
            start_offsets = self._starts()
            backlog = self._source.backlog(self._spark, self._slowest(start_offsets))
            self._deliver(
                self._parse(backlog), start_offsets, f"{self._name}.{uuid.uuid4().hex}"
            )

    def start(self, run: RunConfig) -> StreamingQuery:
        """Stream the log from the groups' committed offsets."""
        self._finish_interrupted()
        start_offsets = self._starts()
        messages = self._parse(
            self._source.stream(self._spark, self._slowest(start_offsets))
        )

        def deliver_batch(batch: DataFrame, label: str) -> None:
            self._deliver(batch, start_offsets, f"{self._name}.{label}")

        return start_foreach_batch(
            messages, deliver_batch, run, f"{self._name}-{self._circumstances()}"
        )

    def _circumstances(self) -> str:
        """Return a fingerprint of the groups and external commits, used in the checkpoint name.

        While it is unchanged, Spark reuses its checkpoint and avoids rescanning old files. Adding or rewinding a group
        changes it, which restarts the stream with a new checkpoint from the slowest group's offsets.
        """
        groups_hash = self._groups.agg(F.bit_xor(F.xxhash64("group_name"))).first()
        external_commits = [
            label
            for label in self._table.names()
            if not label.startswith(f"{self._name}.")
        ]
        if self._commits.imported is not None:
            external_commits.append(
                self._commits.imported.agg(
                    F.count("*"), F.max(F.unix_micros("committed_at"))
                ).first()
            )
        return hashlib.sha256(
            repr([groups_hash[0], *external_commits]).encode()
        ).hexdigest()[:12]

    def _starts(self) -> DataFrame | None:
        is_first_run = self._commits.imported is None and not self._table.names()
        return None if is_first_run else cut_lineage(self.positions())

    def _slowest(self, start_offsets: DataFrame | None) -> DataFrame | None:
        return (
            None
            if start_offsets is None
            else min_group_positions(start_offsets, self._groups.count())
        )

    def _unread(
        self, messages: DataFrame, start_offsets: DataFrame | None
    ) -> DataFrame:
        group_messages = replicate(messages, self._groups)
        return (
            group_messages
            if start_offsets is None
            else unread_by_group(group_messages, start_offsets)
        )

    def _deliver(
        self, messages: DataFrame, start_offsets: DataFrame | None, label: str
    ) -> None:
        if (self._table / label).exists():
            return
        with cached(messages):
            max_offsets = messages.groupBy("log_partition").agg(
                F.max("log_offset").alias("log_offset")
            )
            self._commits.prepare(
                self._unread(max_offsets, start_offsets).withColumn(
                    "next_offset", F.col("log_offset") + 1
                ),
                label,
            )
            self._write(self._unread(messages, start_offsets), label)
        self._commits.publish(self._spark, label)

    def _finish_interrupted(self) -> bool:
        staged_commits = self._commits.prepared(self._spark, f"{self._name}.")
        for label, end_offsets in staged_commits.items():
            if not end_offsets.join(self._groups, "group_name", "left_anti").isEmpty():
                raise ValueError(
                    "Let the interrupted batch finish before taking one of its groups away"
                )
            start_offsets = self._starts()
            with cached(
                self._parse(
                    self._source.backlog(self._spark, self._slowest(start_offsets))
                )
            ) as messages:
                unread_messages = join_lookup(
                    self._unread(messages, start_offsets),
                    end_offsets.drop("committed_at"),
                    _OFFSET_KEY_COLUMNS,
                )
                self._write(
                    unread_messages.filter(
                        F.col("log_offset") < F.col("next_offset")
                    ).drop("next_offset"),
                    label,
                )
            self._commits.publish(self._spark, label)
        return bool(staged_commits)
