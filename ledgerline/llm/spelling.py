"""Grouping the spelling variants of a corpus' words.

Two words are near if one inserted, deleted or replaced code point turns one
into the other: their common prefix and common suffix together reach the longer
word's length less one. Whole tiles of words are compared at once, as padded
matrices of code points.

Tiles are formed where near words must meet. An edit leaves the first or the
second half of a word as it was, so words are grouped by each half, and by
length, since near words differ by one code point at most. A large group is
cut into tiles, and each two of them are compared apart from the others. No
pair leaves a task: each word gets the number of its near words and the most
frequent one.

NULL and empty texts have no words. Repeated rows count once per row. An empty
table gives an empty result. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.lookups import looked_up
from ledgerline.llm.store import stored

RUN = r"[A-Za-zÀ-ÿ]+"

_TILE = 2048
_TASK_ROWS = 50_000


def with_slips(run: Column, doc_id: Column, one_in: int) -> Column:
    """``run`` without one code point in about one of ``one_in`` documents that have it.

    Which documents, and which code point, follows from a checksum of id and run.
    """
    check = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run))
    at = (check % F.length(run)).cast("int")
    return F.when(check % one_in == 0, F.concat(F.substr(run, F.lit(1), at), F.substr(run, at + 2))).otherwise(run)


def word_counts(docs: DataFrame, slip_one_in: int | None = None, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): the corpus' words with A-Z lower-cased, and how often they occur.

    ``slip_one_in`` plants misspellings, as ``with_slips`` makes them, to measure how well variants are found.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = (docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(RUN), F.lit(0))).alias("word"))
            .filter(F.length("word") >= min_length))
    if slip_one_in:
        runs = (runs.withColumn("word", with_slips(F.col("word"), F.col("doc_id"), slip_one_in))
                .filter(F.length("word") >= min_length))
    return runs.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def _shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of equal leading columns of every row of ``left`` with every row of ``right``."""
    same = np.ones((len(left), len(right)), bool)
    count = np.zeros(same.shape, np.min_scalar_type(left.shape[1]))
    for a, b in zip(left.T, right.T):
        same &= a[:, None] == b
        if not same.any():
            break
        count += same
    return count


def _codes(words: list[str], width: int) -> np.ndarray:
    """One row of code points per word, padded with zeros."""
    codes = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    return codes.astype(np.min_scalar_type(codes.max()))


def near_matrix(left: list[str], right: list[str], size: int, by_suffix: bool) -> np.ndarray:
    """Which of the distinct words ``left`` and ``right``, of ``size`` or size + 1 code points, are near each other.

    Two words of size + 1 belong to the next size. Words grouped by their
    suffix leave out those that the groups by prefix find.
    """
    width = size + 1
    prefix = _shared(_codes(left, width), _codes(right, width))
    suffix = _shared(_codes([w[::-1] for w in left], width), _codes([w[::-1] for w in right], width))
    longer = np.array([len(w) > size for w in left])[:, None], np.array([len(w) > size for w in right])
    near = prefix.astype(np.int64) + suffix >= size - 1 + (longer[0] | longer[1])
    near &= ~(longer[0] & longer[1]) & (prefix < width)
    if by_suffix:
        near &= prefix < size // 2
    return near


def _best(words: np.ndarray, others: np.ndarray, counts: np.ndarray, near: np.ndarray) -> list[tuple[str, int, int, str]]:
    """For words with near ones: their number and the first of them, in the order of ``others``."""
    first, found = near.argmax(axis=1), near.sum(axis=1)
    return [(words[i], int(found[i]), int(counts[first[i]]), others[first[i]]) for i in np.flatnonzero(found)]


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words within each pair of tiles; words are sorted by falling count, so that the first near one is the best."""
    keys = ["half", "size", "by_suffix", "x", "y"]
    rows = rows.sort_values([*keys, "n", "word"], ascending=[True] * 5 + [False, True])
    words, counts, own = (rows[name].to_numpy() for name in ("word", "n", "own"))
    where = rows[keys].to_numpy(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], (where[1:] != where[:-1]).any(axis=1)]))
    out = []
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        _, size, by_suffix, x, y = where[start].tolist()
        left, right = (start + np.flatnonzero(own[start:end] == tile) for tile in (x, y))
        if end - start > 1 and len(left) and len(right):
            near = near_matrix(words[left].tolist(), words[right].tolist(), size, bool(by_suffix))
            out += _best(words[left], words[right], counts[right], near)
            if x != y:
                out += _best(words[right], words[left], counts[left], near.T)
    return pd.DataFrame(out, columns=["word", "n_near", "best_n", "best"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best, best_n): every word (word, n) that has near ones, with the most frequent of them.

    Of equally frequent ones it is the first in code-point order.
    """
    length = F.length("word")
    halves = []
    for size in (length, length - 1):
        half = F.floor(size / 2).cast("int")
        for by_suffix, part in ((False, F.substr("word", F.lit(1), half)),
                                (True, F.substr("word", length - (size - half) + 1))):
            halves.append(F.struct(size.alias("size"), F.lit(by_suffix).alias("by_suffix"),
                                   F.xxhash64(size, F.lit(by_suffix), part).alias("half")))
    placed = stored(words.select("word", "n", F.explode(F.array(*halves)).alias("h")).select("word", "n", "h.*"), "halves")
    tiles = (placed.groupBy("half").agg(F.count(F.lit(1)).alias("members"), F.min(F.length("word") - F.col("size")).alias("over"))
             .filter("members > 1 AND over = 0").select("half", "members", F.ceil(F.col("members") / _TILE).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int")
    met = (looked_up(placed, stored(tiles, "tiles"), "half", "members").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
           .select("word", "n", "size", "by_suffix", "half", "own", F.least("own", "other").alias("x"),
                   F.greatest("own", "other").alias("y")))
    met = stored(met, "tiled_words")
    tasks = 1 + met.count() // _TASK_ROWS
    return (met.groupBy(F.pmod(F.xxhash64("half", "x", "y"), F.lit(tasks)))
            .applyInPandas(_compare, "word string, n_near long, best_n long, best string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("best_n")).alias("rank"), "best")).alias("b"))
            .select("word", "n_near", "b.best", (-F.col("b.rank")).alias("best_n")))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word reached by following ``forms`` (word, form), which must not go round in circles.

    Each round doubles the steps taken.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "steps")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(ahead, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       "steps")
        if not steps.filter("moved").head(1):
            return steps.select("word", "root")
        steps = steps.drop("moved")


def variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The usual form of every word of (word, n).

    Returns word, n, n_near (its near words), form, form_n and root. The form
    is the most frequent near word if it occurs at least ``times`` (over 1) as
    often, else NULL; the root is the form of the form and so on, or the word itself.
    """
    words = stored(words, "words")
    near = stored(near_words(words), "near_words")
    usual = F.col("best_n") >= times * F.col("n")
    known = stored(words.join(near, "word", "left")
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(usual, F.col("best")).alias("form"), F.when(usual, F.col("best_n")).alias("form_n")), "forms")
    return (known.join(roots(known.filter("form IS NOT NULL")), "word", "left")
            .withColumn("root", F.coalesce("root", "word")))
