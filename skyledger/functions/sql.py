"""Helpers for building common SQL fragments.

Expressions are mostly written as SQL because each Column method is a JVM call, which adds up in large plans.
"""

from collections.abc import Iterable
from datetime import timedelta


def quote_literals(names: Iterable[str]) -> str:
    """Format library-defined names as comma-separated SQL string literals. The names are not escaped."""
    return ", ".join(f"'{name}'" for name in names)


def interval(duration: timedelta) -> str:
    return f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS"


def over(*partition_cols: str, order: str = "", frame: str = "") -> str:
    """Build the OVER clause of a window function."""
    return f"OVER (PARTITION BY {', '.join(partition_cols)} {order and f'ORDER BY {order}'} {frame})"
