"""Removing passages that repeat earlier ones, wherever in a line they start or end.

Every run of ``least_words`` words is a window, and a passage repeats an
earlier one if all its windows do. Comparing all windows of a corpus would cost
a row per word, so winnowing finds first where texts may be alike: the smallest
hash among the half-length runs inside a window is the window's mark. Equal
windows have equal marks, and neighbouring windows mostly share theirs, so few
marks are stored. Only windows whose mark occurs more than once are compared.
Together, the equal ones reach as far to both sides as the texts agree word
by word. Whole copies of an earlier text are known by the text's hash; their
windows are not compared. Texts and windows are known by 128 bits of hash.

A window that occurred before, in a document with a smaller id or further up in
the same one, is deleted. The first occurrence stays whole.

Only words are compared, not the white space between them. Lines left without
words go, with the empty lines inside the passage. NULL and empty texts are
returned as they are. Rows with the same id and text are treated as one
document, other rows each as their own. An empty table gives an empty result.
All other columns are carried along.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.lookups import looked_up
from ledgerline.llm.store import stored
from ledgerline.llm.words import hashes

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xBF58476D1CE4E5B9)
_HALF = np.uint64(32)
_TEXTS_AT_ONCE = 64


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _MULTIPLIER
    mixed ^= mixed >> _HALF
    mixed += right
    mixed *= _FINISH
    return mixed ^ (mixed >> _HALF)


def _over_runs(values: np.ndarray, size: int, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``combine`` over every run of ``size`` values, from runs of half the length that may overlap."""
    length = 1
    while length < size:
        step = min(length, size - length)
        values = combine(values[:-step], values[step:])
        length += step
    return values


def _marks(hashed: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The mark of every window, and the hashes of all short runs that are the mark of some window."""
    short = least_words - least_words // 2
    reach = least_words - short + 1
    runs = _over_runs(hashed, short, _mixed)
    marks = _over_runs(runs, reach, np.minimum)
    around = np.zeros(reach - 1, np.uint64)
    return marks, runs[_over_runs(np.concatenate([around, marks, around]), reach, np.maximum) == runs]


def _word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def without_passages(text: bytes, firsts: np.ndarray, least_words: int) -> tuple[bytes, int]:
    """``text`` without the windows that start at the words ``firsts``, and the number of lines that lost something.

    Without ``firsts``, all windows are deleted.
    """
    starts, ends = _word_places(text)
    firsts = np.unique(firsts) if len(firsts) else np.arange(len(starts) - least_words + 1)
    if not len(firsts):
        return text, 0
    apart = np.flatnonzero(np.diff(firsts) > least_words) + 1
    cuts = [(int(starts[run[0]]), int(ends[run[-1] + least_words - 1])) for run in np.split(firsts, apart)]
    kept, changed, at, cut = [], 0, 0, 0
    for line in text.split(b"\n"):
        end, rest, begin = at + len(line), [], at
        while cut < len(cuts) and cuts[cut][0] <= end:
            rest.append(text[begin:max(begin, cuts[cut][0])].strip())
            begin = min(cuts[cut][1], end + 1)
            if cuts[cut][1] > end:
                break
            cut += 1
        if rest:
            changed += 1
            line = b" ".join(part for part in [*rest, text[begin:end].strip()] if part)
        if line or not rest:
            kept.append(line)
        at = end + 1
    return b"\n".join(kept), changed


def _in_parts(batches: Iterator[pa.RecordBatch], found: Callable[[dict], dict | None],
              schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """What ``found`` gives for each row, a dictionary of arrays, as batches that cover a few rows each."""
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            parts = [part for row in batch.slice(start, _TEXTS_AT_ONCE).to_pylist() if (part := found(row))]
            if parts:
                yield pa.record_batch([pa.concat_arrays([pa.array(part[field.name], field.type) for part in parts])
                                       for field in schema], schema=schema)


def whole_copies(texts: DataFrame) -> DataFrame:
    """(row): the rows whose text is that of a document with a smaller id."""
    named = stored(texts.filter("text IS NOT NULL").select("doc_id", "row", F.unhex(F.md5("text")).alias("digest")), "digests")
    earliest = (named.groupBy("digest").agg(F.min(F.struct("doc_id", "row")).alias("kept"), F.count(F.lit(1)).alias("n"))
                .filter("n > 1"))
    return looked_up(named, stored(earliest, "shared_texts"), "digest", "n").filter(F.col("row") != F.col("kept.row")).select("row").distinct()


def repeated_windows(texts: DataFrame, least_words: int) -> DataFrame:
    """(row, firsts): numbers of the words (from 0) where a window starts that was found earlier.

    ``texts`` has doc_id, text as bytes, and row, a hash of both. Whole copies have no numbers.
    """
    copies = stored(whole_copies(texts), "copies")

    def mark(row: dict) -> dict | None:
        words = (row["text"] or b"").split()
        if len(words) < least_words:
            return None
        values, times = np.unique(_marks(hashes(words), least_words)[1], return_counts=True)
        return {"doc_id": pa.repeat(pa.scalar(row["doc_id"], pa.int64()), len(values)),
                "row": np.full(len(values), row["row"]), "mark": values.view(np.int64), "times": times}

    def window(row: dict) -> dict:
        hashed = hashes(row["text"].split())
        first = np.flatnonzero(np.isin(_marks(hashed, least_words)[0].view(np.int64), row["marks"]))
        content = _over_runs(hashed, least_words, _mixed)[first].view(np.int64)
        check = _over_runs(_mixed(hashed, hashed), least_words, _mixed)[first].view(np.int64)
        _, at, inverse = np.unique(content, return_index=True, return_inverse=True)
        before = at[inverse]
        return {"place": np.full(len(first), row["place"]), "first": first, "content": content, "check": check,
                "again": first >= first[before] + least_words}

    mark_schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("mark", pa.int64()), ("times", pa.int64())])
    window_schema = pa.schema([("place", pa.int64()), ("first", pa.int32()), ("content", pa.int64()), ("check", pa.int64()),
                               ("again", pa.bool_())])
    marks = stored(texts.mapInArrow(
        lambda b: _in_parts(b, mark, mark_schema), "doc_id long, row long, mark long, times long")
        .join(copies, "row", "left_anti"), "marks")
    shared = stored(marks.groupBy("mark").agg(F.sum("times").alias("n")).filter("n > 1").select("mark"), "shared")
    # The sorted order numbers the texts, so that one number tells which of two comes first.
    alike = stored(marks.join(shared, "mark", "left_semi").groupBy("doc_id", "row").agg(F.collect_set("mark").alias("marks"))
                   .orderBy("doc_id", "row").select("row", "marks", F.monotonically_increasing_id().alias("place")), "alike")
    windows = stored(texts.join(alike, "row").select("text", "marks", "place").mapInArrow(
        lambda b: _in_parts(b, window, window_schema), "place long, first int, content long, check long, again boolean"), "windows")
    earliest = stored(windows.groupBy("content", "check").agg(F.min("place").alias("kept"), F.count(F.lit(1)).alias("n"))
                      .filter("n > 1").select("content", "check", "kept"), "earliest")
    later = windows.join(earliest, ["content", "check"]).filter("place > kept OR again")
    return (later.groupBy("place").agg(F.collect_set("first").alias("firsts"))
            .join(alike, "place").select("row", "firsts")
            .unionByName(copies.withColumn("firsts", F.array().cast("array<int>"))))


def drop_repeated_passages(docs: DataFrame, least_words: int = 50, count_as: str = "removed_lines") -> DataFrame:
    """``docs`` without the passages of at least ``least_words`` words that occurred before.

    Adds, or replaces, the column ``count_as``: the number of lines deleted from each text in whole or in part.
    """
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, firsts in batches:
            yield pd.DataFrame([(None, 0) if f is None else without_passages(t, f, least_words)
                                for t, f in zip(texts, firsts)], columns=["text", "lines"])

    row = F.xxhash64("doc_id", "text").alias("row")
    repeated = stored(repeated_windows(docs.select("doc_id", F.col("text").cast("binary").alias("text"), row), least_words),
                      "repeated_windows")
    text = F.col("document.text")
    # Spark repeats a deterministic function for a filter on its result, and so would cut every text twice.
    change = F.pandas_udf(cut, "text binary, lines int").asNondeterministic()(
        F.when(F.col("firsts").isNotNull(), text.cast("binary")), F.col("firsts"))
    left = F.when(F.col("firsts").isNull(), text).otherwise(F.col("cut.text").cast("string"))
    kept = [name for name in docs.columns if name != count_as]
    return (docs.select(F.struct(*docs.columns).alias("document"), row).join(repeated, "row", "left").withColumn("cut", change)
            .select(*[(left if name == "text" else F.col("document")[name]).alias(name) for name in kept],
                    F.col("cut.lines").alias(count_as)))
