"""Rendering typed report frames as filings: column order, labels, widths and formats.

A layout is a list of ``(field, kind, width)``. The whole filing is one
generated ``select``; NULL stays NULL in every kind.

Kinds:
  text      text cut to ``width`` characters
  nodash    text with ``-`` removed, then cut to ``width``
  money     two-decimal plain text, half away from zero, minus sign kept
  date      ``yyyy-MM-dd``
  compact   ``yyyyMMdd``
  int       whole number as text
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import two_decimal_text

Layout = Sequence[tuple[str, str, int | None]]


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def render_field(c: Column, kind: str, width: int | None) -> Column:
    if kind == "text":
        out = c.cast("string")
    elif kind == "nodash":
        out = F.replace(c.cast("string"), F.lit("-"), F.lit(""))
    elif kind == "money":
        out = two_decimal_text(c)
    elif kind == "date":
        out = F.date_format(c, "yyyy-MM-dd")
    elif kind == "compact":
        out = F.date_format(c, "yyyyMMdd")
    elif kind == "int":
        out = c.cast("long").cast("string")
    else:
        raise ValueError(f"unknown layout kind {kind!r}")
    if width is not None:
        out = F.substring(out, 1, width)
    return out


def apply_layout(df: DataFrame, layout: Layout, labels: dict[str, str] | None = None) -> DataFrame:
    """Render ``df`` in the layout's order; ``labels`` renames fields for export."""
    labels = labels or {}
    return df.select(*[render_field(_q(field), kind, width).alias(labels.get(field, field))
                       for field, kind, width in layout])
