"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
the text's word shingles. Documents link when their fingerprints differ in few
bits.

To find them, fingerprints are cut into segments. If two differ in at most r
bits, one of their segments differs in at most r / segments bits. So every
fingerprint asks, in each segment, for all values within that small distance of
its own, and is compared in full with those stored there. Segments get longer,
and answers stay few, as the number of fingerprints grows.

Equal fingerprints are handled as one. Tasks return only the links that
connect fingerprints not connected before, so a large group of near copies gives
about one link a member, not all its pairs.

NULL and empty texts have fingerprint zero and link like any other. Repeated
rows of one id give repeated result rows. An empty table gives an empty result.
Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.components import components
from ledgerline.llm.lookups import looked_up
from ledgerline.llm.store import stored

_BITS = 64
_SEED = 42
_CELL = 4096
_TASK_ROWS = 200_000
_TOGETHER = 1 << 20


def fingerprint(text: bytes | None, size: int = 4) -> int:
    """SimHash of a UTF-8 text's ``size``-word shingles, repeats included; zero without words.

    A text with fewer words has its whole sequence as its one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = list(zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()))
    ones = np.zeros(_BITS, np.int64)
    for at in range(0, len(spans), _TOGETHER // _BITS):
        hashed = np.array([xxh64_intdigest(joined[a:b], _SEED) for a, b in spans[at:at + _TOGETHER // _BITS]], "<u8")
        ones += np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = 4) -> DataFrame:
    """(doc_id, bits): the fingerprint of every document as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, size) for text in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", bits(F.col("text").cast("binary")).alias("bits"))


def segments(count: int, distance: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of each segment for ``count`` fingerprints.

    A segment has about as many values as there are fingerprints. If every
    segment differed by more than its radius, the sum would exceed ``distance``.
    """
    parts = max(2, min(distance + 1, int(_BITS / math.log2(max(count, 4)))))
    least, rest = divmod(distance, parts)
    cuts = [_BITS * i // parts for i in range(parts + 1)]
    return [(a, b - a, least if i <= rest else least - 1) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def _probes(marks: DataFrame, count: int, distance: int) -> DataFrame:
    """(place, own, bits): where each fingerprint is stored (own) and where it asks for others.

    Of two values, the smaller asks for the larger, so that each pair meets once a segment.
    """
    balls = [F.struct(F.lit(number).cast("long").alias("number"), F.lit(shift).alias("shift"),
                      F.lit((1 << width) - 1).cast("long").alias("mask"),
                      F.lit(sum(1 << bit for bit in flipped)).cast("long").alias("flip"))
             for number, (shift, width, radius) in enumerate(segments(count, distance))
             for k in range(radius + 1) for flipped in combinations(range(width), k)]
    value = F.expr("shiftrightunsigned(bits, shift) & mask")
    asked = value.bitwiseXOR(F.col("flip"))
    return (marks.select("bits", F.explode(F.array(*balls)).alias("ball")).select("bits", "ball.*")
            .filter(asked >= value)
            .select((F.col("number") * (1 << 40) + asked).alias("place"), (F.col("flip") == 0).alias("own"), "bits"))


def connecting(size: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Those of the links between ``size`` items that connect parts not connected before: fewer than ``size``."""
    part, kept = np.arange(size), [(np.zeros(0, np.int64),) * 2]
    for a, b in links:
        while len(a):
            x, y = part[a], part[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            high, first = np.unique(np.maximum(x, y), return_index=True)
            kept.append((a[first], b[first]))
            part[high] = np.minimum(x, y)[first]
            while (part[part] != part).any():
                part = part[part]
    return tuple(np.concatenate(ends) for ends in zip(*kept))


def _compare(distance: int):
    def close(rows: pa.Table) -> pa.Table:
        """Links between the fingerprints stored in each cell and those that ask there."""
        cells, own = rows["cell"].to_numpy(), rows["own"].to_numpy()
        marks, node = np.unique(rows["bits"].to_numpy(), return_inverse=True)
        order = np.argsort(cells[own], kind="stable")
        held, held_at = node[own][order], cells[own][order]
        asks, asks_at = node[~own], cells[~own]
        start = np.searchsorted(held_at, asks_at, "left")
        many = np.searchsorted(held_at, asks_at, "right") - start
        values = marks.view(np.uint64)

        def links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            done = np.concatenate([[0], np.cumsum(many)])
            at = 0
            while at < len(asks):
                to = max(at + 1, int(np.searchsorted(done, done[at] + _TOGETHER, "right")) - 1)
                n = many[at:to]
                a = np.repeat(asks[at:to], n)
                b = held[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[at:to], n)]
                near = (np.bitwise_count(values[a] ^ values[b]) <= distance) & (a != b)
                yield a[near], b[near]
                at = to

        a, b = connecting(len(marks), links())
        return pa.table({"a": pa.array(marks[a]), "b": pa.array(marks[b])})

    return close


def close_pairs(marks: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``bits`` within ``distance`` bits of each other.

    A place where many fingerprints meet is cut into cells, each a task's work of its own.
    """
    probes = _probes(marks, marks.count(), distance)
    met = (probes.groupBy("place").agg(F.count_if("own").alias("held"), F.count(F.lit(1)).alias("asks"))
           .filter("held > 0 AND asks > 1")
           .select("place", "asks", F.ceil(F.col("held") / _CELL).alias("xs"), F.ceil(F.col("asks") / _CELL).alias("ys")))
    found = looked_up(probes, stored(met, "places"), "place", "asks")
    mark = F.xxhash64("bits")
    columns = F.transform(F.sequence(F.lit(0), F.col("ys") - 1), lambda y: F.xxhash64("place", F.pmod(mark, "xs"), y))
    rows = F.transform(F.sequence(F.lit(0), F.col("xs") - 1), lambda x: F.xxhash64("place", x, F.pmod(mark, "ys")))
    asking = found.select("bits", F.lit(False).alias("own"), F.explode(rows).alias("cell"))
    holding = found.filter("own").select("bits", "own", F.explode(columns).alias("cell"))
    tasks = 1 + (met.agg(F.sum("asks")).first()[0] or 0) // _TASK_ROWS
    return (asking.unionByName(holding).groupBy(F.pmod("cell", F.lit(tasks)))
            .applyInArrow(_compare(distance), "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): fingerprint in hexadecimal and the smallest doc_id reachable by links."""
    marked = stored(fingerprints(docs, size), "fingerprints")
    marks = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("members")), "marks")
    parts = stored(components(close_pairs(marks.select("bits"), distance)).withColumnRenamed("id", "bits"), "parts")
    named = marks.join(parts.hint("merge"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    found = stored(named.join(least.hint("merge"), "component").select("bits", "members", "component_id"), "groups")
    return (looked_up(marked, found, "bits", "members")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
