"""Count, deliver and analyse emoji reactions from a live audience with Spark."""

__version__ = "0.2.0"
