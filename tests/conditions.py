"""Overrides that make small test inputs use the same query plans as large ones."""

from contextlib import AbstractContextManager
from unittest.mock import patch

# Keeps even tiny inputs in several partitions, as they would be on a cluster.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def override_hot_key_threshold(threshold: int) -> AbstractContextManager:
    """Temporarily treat any key with more than ``threshold`` rows as a hot key."""
    return patch("grandstand.plans.hot_keys.HOT_ROWS", threshold)
