"""Shared loop machinery for iterative graph algorithms.

Each round of an iterative algorithm adds joins to the plan. Without truncation the plan (and
the recomputation a lost executor triggers) grows with every round, so the state is
checkpointed to the shared checkpoint folder every few rounds: a reliable checkpoint survives
executor loss, unlike a local one. The state is persisted before it is checkpointed, so the
checkpoint job reads cached blocks instead of recomputing the round. Convergence is tested with a
single aggregate action per round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from quarry.session import ensure_checkpoint_dir


class NoConvergence(RuntimeError):
    """An algorithm that runs to convergence hit its round cap."""


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint now (computed once: persisted first, then written)."""
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def truncate(df: DataFrame, round_no: int, every: int = 3) -> DataFrame:
    """Checkpoint ``df`` every ``every`` rounds (no caching of the rounds in between)."""
    if round_no % every == 0:
        return materialize(df)
    return df
