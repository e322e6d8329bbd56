"""Corpus-wide counts of hashed items, answered block by block.

Texts are grouped into blocks of a few megabytes. Each block asks once for the
counts of its distinct items, the items are dealt to buckets by hash, every
bucket adds up what the blocks report, and each block gets back the totals of
just its own items. An item costs one entry per block however often it occurs,
and a frequent item is no heavier than a rare one. Blocks and buckets exchange
a row only where they share items, so rows never outnumber the items. Only the
corpus' three sums are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK_BYTES = 8_000_000
_SHORTEST_HASH = 40
_REPORT = "bucket int, kind int, block int, items binary, counts binary"
_ANSWER = "block int, kind int, bucket int, totals binary"
SUMS = ("all_items", "distinct_items", "single_items")


def block_count(docs: DataFrame) -> int:
    """Number of blocks for a corpus, in proportion to its bytes of text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + size // _BLOCK_BYTES


def in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """(block, doc_id, text as UTF-8 bytes): a document's block follows from its id and text alone."""
    return docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), "doc_id",
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def dealt(items: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of distinct sorted items by bucket, and where each bucket ends."""
    bucket = (items % np.uint64(buckets)).astype(np.int64)
    return np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=buckets))


def short(items: np.ndarray, blocks: int) -> np.ndarray:
    """Hashes cut to the bits that a corpus of so many blocks needs: about one item in a million then shares its hash."""
    return items >> np.uint64(max(0, 64 - _SHORTEST_HASH - blocks.bit_length()))


def squeezed(numbers: np.ndarray) -> bytes:
    """Numbers compressed byte by byte: all first bytes together, then all second ones and so on."""
    packer, parts = zstandard.ZstdCompressor(1).compressobj(), []
    for plane in numbers.view(np.uint8).reshape(-1, numbers.itemsize).T:
        parts += [packer.compress(plane.tobytes()), packer.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)]
    return b"".join([*parts, packer.flush()])


def restored(data: bytes, kind: type[np.unsignedinteger]) -> np.ndarray:
    """The numbers that ``squeezed`` was given."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompressobj().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def packed(items: np.ndarray, buckets: int) -> bytes:
    """A bucket's sorted items in few bytes, whatever the number of buckets.

    Items of one bucket leave the same remainder, so the steps between their
    quotients suffice; the highest bytes of these are nearly all zero.
    """
    return squeezed(np.diff(items // np.uint64(buckets), prepend=np.uint64(0)))


def unpacked(data: bytes, bucket: int, buckets: int) -> np.ndarray:
    """The items that ``packed`` was given."""
    return np.cumsum(restored(data, np.uint64), dtype=np.uint64) * np.uint64(buckets) + np.uint64(bucket)


def reported(blocked: DataFrame, buckets: int,
             report: Callable[[pa.Table], dict[int, tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """What each block holds, one row per block, kind and bucket with items.

    ``report`` turns a block's rows into {kind: (sorted distinct items, count of each)}.
    """
    def ask(rows: pa.Table) -> pa.Table:
        block = rows["block"][0].as_py()
        out = []
        for kind, (items, counts) in report(rows).items():
            order, ends = dealt(items, buckets)
            items, counts, start = items[order], counts[order].astype(np.uint32), 0
            for bucket, end in enumerate(ends.tolist()):
                if end > start:
                    out.append((bucket, kind, block, packed(items[start:end], buckets), squeezed(counts[start:end])))
                start = end
        return pa.table({name: pa.array([row[i] for row in out], kind) for i, (name, kind) in enumerate(
            [("bucket", pa.int32()), ("kind", pa.int32()), ("block", pa.int32()), ("items", pa.binary()),
             ("counts", pa.binary())])})

    return blocked.groupBy("block").applyInArrow(ask, _REPORT)


def _added(rows: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Totals of a bucket's distinct items, the place of each reported item among them, and the length of each report."""
    bucket = rows["bucket"][0].as_py()
    parts = [unpacked(x, bucket, buckets) for x in rows["items"].to_pylist()]
    counts = np.concatenate([restored(x, np.uint32) for x in rows["counts"].to_pylist()])
    distinct, place = np.unique(np.concatenate(parts), return_inverse=True)
    return np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64), place, [len(p) for p in parts]


def totals(reports: DataFrame, buckets: int) -> DataFrame:
    """Totals over all blocks, one answer row per report row, in the order that ``dealt`` gives the block's items."""
    def add(rows: pa.Table) -> pa.Table:
        summed, place, lengths = _added(rows, buckets)
        back = np.split(np.minimum(summed, 0xFFFFFFFF).astype(np.uint32)[place], np.cumsum(lengths)[:-1])
        return pa.table({"block": rows["block"], "kind": rows["kind"], "bucket": rows["bucket"],
                         "totals": pa.array([squeezed(x) for x in back], pa.binary())})

    return reports.groupBy("bucket", "kind").applyInArrow(add, _ANSWER)


def sums(reports: DataFrame, buckets: int) -> DataFrame:
    """One row: the corpus' number of items of kind 0, of distinct ones, and of those counted once."""
    def add(rows: pa.Table) -> pa.Table:
        summed = _added(rows, buckets)[0] if rows["kind"][0].as_py() == 0 else np.zeros(0, np.int64)
        found = (summed.sum(), (summed > 0).sum(), (summed == 1).sum())
        return pa.table({name: pa.array([int(n)], pa.int64()) for name, n in zip(SUMS, found)})

    return (reports.groupBy("bucket", "kind").applyInArrow(add, ", ".join(f"{name} long" for name in SUMS))
            .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in SUMS]))


def answered(answers: pa.Table, kind: int, items: np.ndarray, buckets: int) -> np.ndarray:
    """A block's totals in the order of its sorted distinct items."""
    rows = sorted((r for r in answers.to_pylist() if r["kind"] == kind), key=lambda r: r["bucket"])
    found = np.zeros(len(items), np.int64)
    if rows:
        found[dealt(items, buckets)[0]] = np.concatenate([restored(r["totals"], np.uint32) for r in rows])
    return found
