"""Joining many rows with the one row of a table that has their key, however uneven the keys are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def looked_up(rows: DataFrame, table: DataFrame, key: str, weight: str, heavy: int = 1000) -> DataFrame:
    """Inner join of ``rows`` and ``table`` on ``key``; ``table`` has each key once.

    ``weight`` is the column of ``table`` that tells how many rows have the key.
    Keys with more than 1 / ``heavy`` of the total weight, so fewer than
    ``heavy`` of them, are broadcast and their rows stay where they are. Only
    the other rows are shuffled, and none of their keys is large. They are
    always shuffled: by its compressed size Spark would broadcast a table that
    takes many times that in memory. ``rows`` and ``table`` are read twice, so
    they should be stored or cheap.
    """
    least = (table.agg(F.sum(weight)).first()[0] or 0) / heavy
    large, small = table.filter(F.col(weight) > least), table.filter(F.col(weight) <= least)
    stay = rows.join(F.broadcast(large), key)
    move = rows.join(F.broadcast(large.select(key)), key, "left_anti").join(small.hint("merge"), key)
    return stay.unionByName(move)
