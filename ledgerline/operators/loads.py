"""Load bookkeeping: stamping rows of a load and keeping only the current load's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The floor used when the ledger has no initialization load: 1900-01-01 UTC in epoch seconds.
NO_INITIALIZATION_FLOOR = -2208988800


def load_time(load_id: Column) -> Column:
    """A load id (epoch seconds as text, fractions allowed) as a UTC timestamp."""
    return F.timestamp_micros((load_id.cast("decimal(20,6)") * 1_000_000).cast("long"))


def stamp_load(df: DataFrame, load_id: str, keys: Sequence[str] | None = None) -> DataFrame:
    """Stamp every row with the load id, the load time and a row key.

    The row key is a SHA-256 over ``keys`` (all columns by default), so it is
    equal for identical rows and different for rows that differ in a key.
    """
    cols = list(keys) if keys else df.columns
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    row_key = F.sha2(F.concat_ws("\u0001", *parts), 256)
    lid = F.lit(load_id)
    return df.withColumns({"load_id": lid, "loaded_to_dw_at": load_time(lid), "row_key": row_key})


def initialization_floor(members: DataFrame) -> DataFrame:
    """One row: the newest load that holds the ledger's root set (its initialization)."""
    roots = members.filter(F.col("account_set_id").isNull())
    return roots.agg(F.coalesce(F.max(F.col("_load_id").cast("decimal(20,6)")),
                                F.lit(NO_INITIALIZATION_FLOOR).cast("decimal(20,6)")).alias("_floor"))


def current_load_only(df: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of ``df`` from loads at or after the ledger's initialization load.

    The floor is a global aggregate (one row), broadcast to every task.
    """
    floor = F.broadcast(initialization_floor(members))
    return (df.crossJoin(floor).filter(F.col("_load_id").cast("decimal(20,6)") >= F.col("_floor"))
            .drop("_floor"))
