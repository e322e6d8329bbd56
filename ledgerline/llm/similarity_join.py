"""Finding groups of near-duplicate documents by the n-grams they share.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a threshold. All links are found: with the shingles of each
document sorted from rare to frequent, two similar documents must share one
within a short prefix, so only documents that meet there are compared. Filters
on length, on the positions of the shared shingle and on the rest of the sets
rule out most of these, and each remaining pair is verified once.

Exact copies are represented by one document. Large groups of near copies are
linked to a common member first; afterwards only pairs whose documents are not
yet connected are looked at, so no group is expanded into all its pairs.

NULL, empty and wordless texts have no shingles and link with nothing. Texts
under five words have their whole sequence as one shingle. Repeated rows of
one id give repeated result rows. An empty table gives an empty result. Only
doc_id and text are read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import counts
from ledgerline.llm.components import components
from ledgerline.llm.lookups import looked_up
from ledgerline.llm.store import stored
from ledgerline.llm.words import shingles

_SIGNATURE_BITS = 1024
_CELL = 2048
_CELL_ROWS = 100_000
_SETS = ("doc_id long, n long, prefix array<struct<shingle long, at int>>, shingles binary, signature binary")


def _needed(percent: int, n: Column, m: Column) -> Column:
    """Shared shingles that sets of n and m need to reach the threshold."""
    return F.ceil(F.lit(percent) * (n + m) / (100 + percent))


def _signature(items: np.ndarray) -> bytes:
    """Parity of the number of shingles in each of 1,024 hash cells.

    Cells that differ between two sets need at least one unshared shingle
    each, which bounds the number of shared ones from above.
    """
    cells = np.bincount((items % np.uint64(_SIGNATURE_BITS)).astype(np.int64), minlength=_SIGNATURE_BITS)
    return np.packbits((cells & 1).astype(np.uint8)).tobytes()


def shingle_sets(docs: DataFrame, copies: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: number of shingles and, if its prefix meets another document's, prefix, set and signature.

    The prefix lists the shingles that other documents have too, rarest first,
    with their places in that order. ``copies`` (doc_id) names documents that
    another one stands for; they get their number of shingles only.
    """
    blocks = counts.block_count(docs)
    blocked = counts.in_blocks(docs, blocks)

    def report(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        found = np.concatenate([shingles(t, size) for t in rows["text"].to_pylist()])
        return {0: np.unique(counts.short(found, blocks), return_counts=True)}

    def described(rows: pa.Table, answers: pa.Table) -> pa.Table:
        sets = [shingles(t, size) for t in rows["text"].to_pylist()]
        items, inverse = np.unique(counts.short(np.concatenate(sets), blocks), return_inverse=True)
        kept = [r["totals"] for r in answers.to_pylist() if r["kind"] == 1]
        copied = set(np.frombuffer(b"".join(kept), np.int64).tolist())
        known = counts.answered(answers, 0, items, blocks)
        out, start = [], 0
        for doc_id, own in zip(rows["doc_id"].to_pylist(), sets):
            spread, n = known[inverse[start:start + len(own)]], len(own)
            start += n
            order = np.lexsort((own, spread))[:n - -(-percent * n // 100) + 1] if n else []
            met = [(int(own[i].astype(np.int64)), at) for at, i in enumerate(order) if spread[i] > 1]
            if met and doc_id not in copied:
                out.append((doc_id, n, [{"shingle": s, "at": at} for s, at in met], own.tobytes(), _signature(own)))
            else:
                out.append((doc_id, n, None, None, None))
        kinds = [("doc_id", pa.int64()), ("n", pa.int64()),
                 ("prefix", pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int32())]))),
                 ("shingles", pa.binary()), ("signature", pa.binary())]
        return pa.table({name: pa.array([row[i] for row in out], kind) for i, (name, kind) in enumerate(kinds)})

    def listed(rows: pa.Table) -> pa.Table:
        ids = rows["doc_id"].to_numpy().astype(np.int64).tobytes()
        return pa.table({"block": rows["block"][:1], "kind": pa.array([1], pa.int32()), "bucket": pa.array([0], pa.int32()),
                         "totals": pa.array([ids], pa.binary())})

    answers = counts.totals(counts.reported(blocked, blocks, report), blocks)
    named = copies.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))
    answers = answers.union(named.groupBy("block").applyInArrow(listed, answers.schema))
    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(described, _SETS)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold."""
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right):
            x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(found, dtype=bool)

    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(F.pandas_udf(similar, "boolean")("left", "right")).select("a", "b"))


def _star_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Each document with one common member of every prefix group it is in, where the filters allow a link."""
    hub = F.min(F.struct(F.xxhash64("doc_id").alias("order"), "doc_id", "n", "at")).alias("hub")
    joined = postings.join(postings.groupBy("shingle").agg(hub), "shingle").filter("doc_id <> hub.doc_id")
    rest = 1 + F.least(F.col("n") - F.col("at"), F.col("hub.n") - F.col("hub.at")) - 1
    return (joined.filter(rest >= _needed(percent, F.col("n"), F.col("hub.n")))
            .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")).distinct())


def _cell_pairs(rows: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Pairs of one prefix group whose documents are not connected yet and pass all filters."""
    ids, part, n, at, side = (rows[c].to_numpy() for c in ("doc_id", "component", "n", "at", "side"))
    signs = np.frombuffer(b"".join(rows["signature"]), np.uint64).reshape(len(rows), -1)
    found = []
    for i in range(len(rows) - 1):
        m, later = n[i + 1:], slice(i + 1, None)
        needed = -(-percent * (n[i] + m) // (100 + percent))
        maybe = ((part[later] != part[i]) & (np.minimum(n[i] - at[i], m - at[later]) >= needed)
                 & ((side[later] != side[i]) | (side[i] == 0)))
        if not maybe.any():
            continue
        at_j = np.flatnonzero(maybe) + i + 1
        apart = np.bitwise_count(signs[at_j] ^ signs[i]).sum(axis=1, dtype=np.int64)
        at_j = at_j[(n[i] + n[at_j] - apart) // 2 >= needed[at_j - i - 1]]
        found += [(min(ids[i], ids[j]), max(ids[i], ids[j])) for j in at_j]
    return found


def _open_pairs(postings: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that meet in a prefix, pass the filters and are not connected by the links found so far.

    Groups are cut into cells of about 2,048 documents and compared cell by
    cell, so that a group of any size is spread over many tasks.
    """
    named = (postings.join(parts.withColumnRenamed("id", "doc_id").hint("merge"), "doc_id", "left")
             .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = (named.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.count(F.lit(1)).alias("members"))
             .filter("low < high").select("shingle", F.ceil(F.col("members") / _CELL).cast("int").alias("cells")))
    own = F.pmod(F.xxhash64("doc_id"), F.col("cells")).cast("int")
    rows = (named.join(mixed.hint("merge"), "shingle").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
            .withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other"))
            .withColumn("side", F.when(F.col("x") == F.col("y"), 0).when(F.col("own") == F.col("x"), 1).otherwise(2))
            .join(sets.select("doc_id", "signature"), "doc_id")
            .select("shingle", "x", "y", "doc_id", "component", "n", "at", "side", "signature"))
    rows = stored(rows, "meetings")
    buckets = 1 + rows.count() // _CELL_ROWS

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        pairs = set()
        for _, members in group.groupby(["shingle", "x", "y"], sort=False):
            pairs.update(_cell_pairs(members, percent))
        return pd.DataFrame(sorted(pairs), columns=["a", "b"], dtype="int64")

    return (rows.withColumn("bucket", F.pmod(F.xxhash64("shingle", "x", "y"), F.lit(buckets)))
            .groupBy("bucket").applyInPandas(compare, "a long, b long").distinct())


def _contracted(links: DataFrame, parts: DataFrame) -> DataFrame:
    """The links between parts of the graph, one for each two parts however many documents link them."""
    for end in ("a", "b"):
        links = (links.join(parts.select(F.col("id").alias(end), "component").hint("merge"), end, "left")
                 .withColumn(end, F.coalesce("component", end)).drop("component"))
    return links.distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id): component_id is the smallest doc_id reachable by links."""
    texts = stored(docs.select("doc_id", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest")), "digests")
    shared = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    copies = stored(looked_up(texts, stored(shared, "shared_texts"), "digest", "n").filter("doc_id <> first").select("doc_id", "first"), "copies")
    described = stored(shingle_sets(docs, copies, size, percent), "shingles")
    sets = described.filter("prefix IS NOT NULL")
    postings = sets.select("doc_id", "n", F.explode("prefix").alias("p")).select("doc_id", "n", "p.shingle", "p.at")
    linked = stored(verified(_star_pairs(postings, percent), sets, percent), "star_links")
    parts = components(linked)
    more = verified(_open_pairs(postings, parts, sets, percent), sets, percent)
    whole = components(_contracted(more, parts))
    found = (parts.withColumnRenamed("component", "part")
             .join(whole.withColumnRenamed("id", "part").hint("merge"), "part", "full")
             .select(F.coalesce("id", "part").alias("first"), F.coalesce("component", "part").alias("component")))
    return (described.select("doc_id", "n").join(copies.hint("merge"), "doc_id", "left")
            .withColumn("first", F.coalesce("first", "doc_id")).join(found.hint("merge"), "first", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "first"))
                    .alias("component_id")))
