"""Column expressions shared by the operators (all built-in, JVM-side)."""

from custodylink.functions.columns import (
    blank_to_null,
    epoch_seconds,
    from_epoch_seconds,
    join_sorted,
    ntz,
    whole_days_between,
)
from custodylink.functions.ranking import sequence_rank

__all__ = [
    "blank_to_null",
    "epoch_seconds",
    "from_epoch_seconds",
    "join_sorted",
    "ntz",
    "sequence_rank",
    "whole_days_between",
]
