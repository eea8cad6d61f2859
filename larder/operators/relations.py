"""Relational helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

# A task that keeps its keys in memory gets about this many.
KEYS_PER_TASK = 1_000_000


def tasks_for(keys: int) -> int:
    """How many tasks ``keys`` keys need, so that a task's memory doesn't grow with the table."""
    return max(1, -(-keys // KEYS_PER_TASK))


def one_per_key(df: DataFrame, keys: list[str] | str) -> DataFrame:
    """Keep one row per key where rows with equal keys are identical copies.

    Copies that meet in one input partition collapse before the shuffle, which
    is on the key alone and so spreads evenly however skewed other columns are.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.dropDuplicates(keys)
