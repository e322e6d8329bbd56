"""Quality rules whose thresholds follow each language and source.

Fixed cut-offs suit one kind of text. Here every rule measures a document,
the measures of each (language, source) are summed up in a quantile sketch,
and a document fails a rule when it lies far outside what its own group
usually shows. The sketch counts values in logarithmic bins: merging two
sketches is adding counts, the result never depends on the order of merging,
and a quantile is right within the bin width of 5 %.

NULL and empty texts measure 0 everywhere and fail the base rule on length.
Rows without language or source form groups of their own. Repeated rows count
once per row. An empty table gives an empty result. Columns other than doc_id,
text, lang and source are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.store import stored
from ledgerline.llm.words import hashes, windows

SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\f"
_CONTINUATION = bytes(range(0x80, 0xC0))
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_MARKS = b"!?#*$%&|<>{}[]()=_~^+/\\@;:\"'`-"
_REPEAT_WINDOW = 8

#: Rules: measure, side on which it may be bad, and the slack always allowed around the group's quartile.
RULES = {
    "word_length": ("both", 1.5),
    "symbol_share": ("high", 0.03),
    "mark_share": ("high", 0.05),
    "upper_share": ("high", 0.15),
    "dup_line_share": ("high", 0.6),
}
_BIN_WIDTH = float(np.log(1.05))
_LEAST = 1e-3
_MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "n_lines long, n_upper long, n_marks long")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of eight words found at least twice in the text."""
    runs = windows(hashes(words), _REPEAT_WINDOW)
    if not len(runs):
        return 0
    _, inverse, counts = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    if not len(starts):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + _REPEAT_WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The counts of ``_MEASURES`` for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text.translate(None, _SPACES + _CONTINUATION)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            len(text) - len(text.translate(None, _UPPER)), len(text) - len(text.translate(None, _MARKS)))


def _measure_batches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [part.split()[0] for part in _MEASURES.split(", ")]
    for batch in texts:
        yield pd.DataFrame([measure(text or b"") for text in batch], columns=names)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _values() -> dict[str, Column]:
    return {"word_length": _share("word_chars", "n_words"), "symbol_share": _share("n_symbols", "word_chars"),
            "mark_share": _share("n_marks", "word_chars"), "upper_share": _share("n_upper", "word_chars"),
            "dup_line_share": _share("n_dup_lines", "n_lines")}


def sketches(measured: DataFrame) -> DataFrame:
    """(lang, source, rule, bin, n): one mergeable quantile sketch per group and rule."""
    bins = [F.struct(F.lit(rule).alias("rule"),
                     F.when(value < _LEAST, F.lit(0)).otherwise(
                         F.ceil(F.log(value / _LEAST) / _BIN_WIDTH) + 1).cast("int").alias("bin"))
            for rule, value in _values().items()]
    return (measured.filter(F.col("n_words") > 0).select("lang", "source", F.explode(F.array(*bins)).alias("b"))
            .groupBy("lang", "source", "b.rule", "b.bin").agg(F.count(F.lit(1)).alias("n")))


def thresholds(sketch: DataFrame, spread: float, enough: int) -> DataFrame:
    """(lang, source, low_<rule>, high_<rule>): fences ``spread`` half-quartile ranges beyond the quartiles.

    Sketches merge, so a group with fewer than ``enough`` documents is judged
    by the merged sketch of its language, and a small language by that of all
    documents.
    """
    groups = sketch.groupBy("lang", "source").agg((F.sum("n") / len(RULES)).alias("of_source"))
    of_lang = F.sum("of_source").over(Window.partitionBy("lang"))
    level = F.when(F.col("of_source") >= enough, 0).when(of_lang >= enough, 1).otherwise(2)
    groups = groups.select("lang", "source", level.alias("level"))
    levels = F.explode(F.array(
        F.struct(F.lit(0).alias("level"), F.struct("lang", "source").alias("part")),
        F.struct(F.lit(1).alias("level"), F.struct("lang", F.lit(None).cast("string").alias("source")).alias("part")),
        F.struct(F.lit(2).alias("level"), F.struct(F.lit(None).cast("string").alias("lang"),
                                                   F.lit(None).cast("string").alias("source")).alias("part"))))
    merged = (sketch.select("rule", "bin", "n", levels.alias("l"))
              .groupBy("l.level", "l.part", "rule", "bin").agg(F.sum("n").alias("n")))
    part = Window.partitionBy("level", "part", "rule")
    upto = F.sum("n").over(part.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)) / F.sum("n").over(part)
    value = F.when(F.col("bin") == 0, F.lit(0.0)).otherwise(_LEAST * F.exp((F.col("bin") - 1) * _BIN_WIDTH))
    quantiles = (merged.select("level", "part", "rule", value.alias("value"), upto.alias("upto"))
                 .groupBy("level", "part", "rule")
                 .agg(*[F.min(F.when(F.col("upto") >= q, F.col("value"))).alias(name)
                        for name, q in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75))]))
    slack = F.create_map(*[F.lit(x) for rule, (_, s) in RULES.items() for x in (rule, s)])[F.col("rule")]
    fences = quantiles.select(
        "level", "part", "rule",
        (F.col("q1") - spread * (F.col("q2") - F.col("q1")) - slack).alias("low"),
        (F.col("q3") + spread * (F.col("q3") - F.col("q2")) + slack).alias("high"))
    wide = fences.groupBy("level", "part").agg(*[
        F.max(F.when(F.col("rule") == rule, F.col(side))).alias(f"{side}_{rule}")
        for rule in RULES for side in ("low", "high")])
    own_part = (F.when(F.col("g.level") == 0, F.struct("g.lang", "g.source"))
                .when(F.col("g.level") == 1, F.struct(F.col("g.lang").alias("lang"), F.lit(None).cast("string").alias("source")))
                .otherwise(F.struct(F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("source"))))
    return (groups.alias("g").join(wide.alias("w"), (F.col("g.level") == F.col("w.level"))
                                   & own_part.eqNullSafe(F.col("w.part")))
            .select("g.lang", "g.source", *[c for c in wide.columns if c not in ("level", "part")]))


def judge(docs: DataFrame, spread: float = 6.0, enough: int = 50) -> DataFrame:
    """Measures and verdict per document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and failed_rules. ``base_failed`` marks
    texts under 20 words or with over 30 % of their words in repeated runs;
    the others are kept unless they break one of their group's thresholds.
    """
    measures = F.pandas_udf(_measure_batches, _MEASURES)
    measured = stored(docs.select("doc_id", "lang", "source", measures(F.col("text").cast("binary")).alias("m"))
                      .select("doc_id", "lang", "source", "m.*"), "measures")
    limits = stored(thresholds(sketches(measured), spread, enough), "thresholds")
    m, t = measured.alias("m"), limits.alias("t")
    joined = m.join(t, F.col("m.lang").eqNullSafe(F.col("t.lang")) & F.col("m.source").eqNullSafe(F.col("t.source")),
                    "left")
    broken = []
    for rule, value in _values().items():
        outside = value > F.col(f"high_{rule}")
        if RULES[rule][0] == "both":
            outside = outside | (value < F.col(f"low_{rule}"))
        broken.append(F.when(outside, F.lit(rule)))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), F.array_compact(F.array(*broken)).alias("failed_rules"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))
