"""Mixing sources to target weights over the course of training.

Every source gets a share of the mix by its weight, limited to a number of
passes over its own words. Its weight may change while training runs: the
integral of the weight over time says how many of its words are wanted up to
each moment, and inverting that integral gives every document its moment.

Documents with NULL or empty text have size 0 and take part without adding
words. Rows without a source form a source of their own, ordered last.
Repeated rows count once per row. An empty table gives an empty mix. Columns
of the input other than those named are carried along or ignored, never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.store import stored
from ledgerline.llm.words import WORD

WEIGHTS = (5, 2, 1)
#: Change of a source's weight over training: 0.5 starts at half the weight and ends at one and a half times.
SLOPES = (-0.5, 0.5, 0.5)
_BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], slopes: tuple[float, ...],
                   total_share: float, most_passes: float) -> DataFrame:
    """(source, source_size, target, slope) with one row per source.

    Sources take ``weights`` in turn, in code-point order with NULL last. The
    targets add up to ``total_share`` of all words; none exceeds
    ``most_passes`` times its source, and what a limited source leaves is
    shared among the others by weight. With the sources sorted by
    limit / weight, the level that the unlimited ones share follows from
    running sums, so no repeated redistribution is needed.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    ranked = totals.select("source", "source_size", turn.alias("turn")).select(
        "source", "source_size",
        F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn")).alias("weight"),
        F.get(F.array(*[F.lit(float(s)) for s in slopes]), F.col("turn")).alias("slope"),
    ).withColumn("limit", most_passes * F.col("source_size"))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = (total_share * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    level = left / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    leveled = ranked.withColumn("level", level)
    fits = F.col("level") * F.col("weight") <= F.col("limit")
    shared = F.first(F.when(fits, F.col("level")), ignorenulls=True).over(everything)
    return leveled.select("source", "source_size", "slope",
                          F.least("limit", F.coalesce(shared * F.col("weight"), F.col("limit"))).alias("target"))


def _moment(consumed: Column, slope: Column) -> Column:
    """Training time in [0, 1] at which the fraction ``consumed`` of a source's demand is used up.

    The weight runs linearly from 1 - slope to 1 + slope, so demand up to t is
    slope * t^2 + (1 - slope) * t; this is that quadratic's inverse.
    """
    linear = 1 - slope
    root = F.sqrt(linear * linear + 4 * slope * consumed)
    return F.when(consumed <= 0, F.lit(0.0)).otherwise(2 * consumed / (linear + root))


def assign_positions(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, slopes: tuple[float, ...] = SLOPES,
                     total_share: float = 1.5, most_passes: int = 2, carry: bool = False) -> DataFrame:
    """Per document: doc_id, size, source_size, target, taken and positions (one per copy in the mix).

    With ``carry``, also document, a struct of the row's own columns.

    The documents of a source lie in a fixed pseudo-random order on a line as
    long as the source, repeated for every pass; a copy is taken when its
    middle lies before the source's target, so each source's words miss the
    target by half a document at most. The running sums that place documents
    are taken within hashed buckets plus the totals of the buckets before, so
    no source is gathered in one task. The same rows always give the same mix.
    """
    carried = [F.struct(*docs.columns).alias("document")] if carry else []
    measured = (docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *carried)
                .withColumn("spread", F.xxhash64("doc_id", "size"))
                .withColumn("bucket", F.shiftrightunsigned("spread", 64 - _BUCKET_BITS)))
    sizes = stored(measured.drop("document"), "sizes")
    targets = source_targets(sizes, weights, slopes, total_share, most_passes)
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
              .select("source", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("earlier")))
    t, s = targets.alias("t"), starts.alias("s")
    places = stored(s.join(t, F.col("s.source").eqNullSafe(F.col("t.source")))
                    .select("s.source", "s.bucket", "earlier", "source_size", "target", "slope"), "places")
    inside = Window.partitionBy("source", "bucket").orderBy("spread", "doc_id")
    placed = (measured if carry else sizes).withColumn("through", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    d, p = placed.alias("d"), places.alias("p")
    joined = d.join(p, F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.bucket") == F.col("p.bucket")))
    middle = F.col("earlier") + F.col("through") - F.col("size") / 2
    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_passes - 1)),
                                  lambda k: middle + k * F.col("source_size")),
                      lambda at: at < F.col("target"))
    kept = ["document"] if carry else []
    return (joined.select("doc_id", "size", "source_size", "target", "slope", copies.alias("copies"), *kept)
            .select(*kept, "doc_id", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"),
                    F.transform("copies", lambda at: _moment(at / F.col("target"), F.col("slope"))).alias("positions")))


def training_order(docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents, all columns kept, one row per copy, sorted by training position.

    Documents the mix doesn't take are left out.
    """
    taken = assign_positions(docs, carry=True, **settings)
    return taken.select("document", F.explode("positions").alias("position")).orderBy("position").select("document.*")
