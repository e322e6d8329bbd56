"""Compact document fingerprints that stay close when a text is edited.

The byte triplets of a text are counted in hashed buckets. For each bucket the
digest keeps two bits: the quartile, among all buckets, that its count falls
in. One more byte holds the length on a logarithmic scale. Two digests differ
by the steps between their quartiles and lengths, and the difference is
bounded, so unrelated texts of any length score near 0.

NULL counts as the empty text. Texts under three bytes fill no bucket and
differ by length only. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 10
_BUCKETS = 1 << BUCKET_BITS
_LENGTH_STEPS = 8
#: Bound of the difference, in quartile steps per bucket: about what unrelated texts of one language differ by.
BOUND = 1.2


def digest(text: bytes) -> str:
    """Hexadecimal digest: one length byte, then two bits per bucket."""
    size = min(255, round(_LENGTH_STEPS * np.log2(len(text) + 1)))
    codes = np.zeros(_BUCKETS, np.uint8)
    if len(text) >= 3:
        data = np.frombuffer(text, np.uint8).astype(np.uint32)
        triplets = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
        counts = np.bincount((triplets * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS), minlength=_BUCKETS)
        ordered = np.sort(counts)
        for quarter in (1, 2, 3):
            codes += counts > ordered[quarter * _BUCKETS // 4 - 1]
    packed = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return bytes([size]).hex() + packed.astype(np.uint8).tobytes().hex()


def _codes(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    packed = raw[:, 1:]
    return raw[:, 0].astype(np.int16), np.stack([packed >> shift & 3 for shift in (0, 2, 4, 6)], axis=2).astype(np.int8)


def likenesses(left: pd.Series, right: pd.Series) -> pd.Series:
    """1 for equal digests, down to 0 at the bound of the difference."""
    if not len(left):
        return pd.Series([], dtype=float)
    (size_a, a), (size_b, b) = _codes(left), _codes(right)
    steps = np.abs(a - b).sum(axis=(1, 2), dtype=np.int64) / _BUCKETS
    lengths = np.abs(size_a - size_b) / (4 * _LENGTH_STEPS)
    return pd.Series(1 - np.minimum(1, (steps + 0.1 * np.minimum(1, lengths)) / BOUND))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column, as a string."""
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([digest(text or b"") for text in texts], dtype=object)

    return F.pandas_udf(run, "string")(text.cast("binary"))


def likeness(left: Column, right: Column) -> Column:
    """Likeness (0 to 1) of two fingerprints."""
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for a, b in batches:
            yield likenesses(a, b)

    return F.pandas_udf(run, "double")(left, right)


def edit_likeness(edits: DataFrame) -> DataFrame:
    """How close a text's fingerprint stays to that of its edited form and to that of another document.

    ``edits`` holds doc_id, text, edited and next_text. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            own, edited, other = (pd.Series([digest(text or b"") for text in texts], dtype=object) for texts in columns)
            yield pd.DataFrame({"fingerprint": own, "edited_fingerprint": edited,
                                "near_edited": likenesses(own, edited), "near_next": likenesses(own, other)})

    compared = F.pandas_udf(run, "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return (edits.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                         F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                         compared(*[F.col(c).cast("binary") for c in ("text", "edited", "next_text")]).alias("p"))
            .select("doc_id", "n_chars", "edited_sha256", "p.*"))
