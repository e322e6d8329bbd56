"""Generic relational building blocks: pro-rata splits, running totals, entity histories.

Both group-level helpers are written as grouped aggregates joined back on
the group key rather than windows over the raw rows, so a group holding a
large share of all rows is combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import cents_to_usd, try_ratio


def allocate_pro_rata(df: DataFrame, group: Sequence[str], weight: str, totals: Sequence[str],
                      share_column: str = "share") -> DataFrame:
    """Split each group total over the group's rows by weight.

    share = weight / group weight (NULL when that is 0 or NULL); each column
    in ``totals`` is multiplied by the share into ``<column>_allocated``. No
    rounding and no remainder handling.
    """
    sums = df.groupBy(*group).agg(F.sum(weight).alias("_group_weight"))
    out = df.join(sums, list(group), "left").withColumn(share_column,
                                                         try_ratio(F.col(weight), F.col("_group_weight")))
    for t in totals:
        out = out.withColumn(f"{t}_allocated", F.col(share_column) * F.col(t).cast("double"))
    return out.drop("_group_weight")


def running_total(df: DataFrame, group: Sequence[str], order: str, amount: str,
                  output: str = "running_total") -> DataFrame:
    """Cumulative sum of ``amount`` per group in ``order``; rows with equal order values share a total.

    Amounts are first summed per (group, order value) with a partial
    aggregate; the window runs over those sums (few per group however many
    rows a group has) and the totals join back null-safely. NULL order
    values sort first and share one total.
    """
    keys = [*group, order]
    steps = df.groupBy(*keys).agg(F.sum(amount).alias("_step"))
    w = Window.partitionBy(*group).orderBy(F.col(order).asc_nulls_first())
    steps = steps.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                         F.sum("_step").over(w).alias(output))
    on = None
    for i, k in enumerate(keys):
        cond = F.col(k).eqNullSafe(F.col(f"_k{i}"))
        on = cond if on is None else on & cond
    return df.join(steps, on, "left").drop(*[f"_k{i}" for i in range(len(keys))])


def entity_history(versions: DataFrame, entity: str, money: Sequence[str] = ("amount",)) -> DataFrame:
    """Every distinct version of an entity; cents become ``<column>_usd``, times get the entity prefix."""
    out = versions.dropDuplicates(["id", "version", "_row_id"])
    for m in money:
        if m in out.columns:
            out = out.withColumn(f"{m}_usd", cents_to_usd(m)).drop(m)
    return (out.withColumnRenamed("created_at", f"{entity}_created_at")
            .withColumnRenamed("modified_at", f"{entity}_modified_at")
            .withColumnRenamed("id", f"{entity}_id"))


def first_present(*cols: Column) -> Column:
    """The first non-blank trimmed text among the columns."""
    cleaned = [F.nullif(F.trim(c), F.lit("")) for c in cols]
    return F.coalesce(*cleaned)
