"""Versioned entities: picking the newest row per key.

Raw entity tables hold one full state row per ``(id, version)``, arriving
in any order, with replayed copies (same ``_row_id``) and the odd
re-emitted version. Two rules are used:

* ``current_rows``: exactly one row per id -- highest ``version``, then
  the later ``modified_at``, then the larger ``_row_id``.
* ``top_version_rows``: every distinct row holding the highest version of
  its id; re-emitted versions that tie all survive.

Both are written as a ranking window with a rank filter. Spark plans that
as a ``WindowGroupLimit`` that already keeps only the top rows of each key
inside every map task, before the shuffle, so a key holding a large share
of all rows never reaches one task in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first() -> list[str]:
    """Highest version first, then the later modified_at, then the larger _row_id."""
    return ["version DESC NULLS LAST", "modified_at DESC NULLS LAST", "_row_id DESC NULLS LAST"]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Exactly one row per key: the first under ``order`` (a total order is the caller's job).

    ``order`` holds SQL ordering terms (``"version DESC"``) or Columns.
    """
    if all(isinstance(o, str) for o in order):
        part = ", ".join(f"`{k}`" for k in keys)
        rank = F.expr(f"row_number() OVER (PARTITION BY {part} ORDER BY {', '.join(order)})")
    else:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def current_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """Current state of each entity: highest version, ties to later modified_at then larger _row_id."""
    return latest_per_key(df, [key], newest_first())


def top_version_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """All distinct rows that carry the highest version of their key; ties survive.

    Copies share their ``_row_id``, so distinctness is decided on
    ``(key, _row_id)``. That grouping contains the window's partitioning,
    so it needs no second shuffle.
    """
    rank = F.expr(f"rank() OVER (PARTITION BY `{key}` ORDER BY version DESC NULLS LAST)")
    top = df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
    return top.dropDuplicates([key, "_row_id"])


def distinct_versions(df: DataFrame) -> DataFrame:
    """Every version row once: replayed copies (same ``_row_id``) collapse."""
    return df.dropDuplicates(["id", "version", "_row_id"])
