"""A toxicity classifier that does not react to mentions of groups of people.

A logistic model scores the distinct words of a text by their whole form and
their beginnings, so that inflected and unseen forms of an insult count too.
To keep neutral mentions of a group from raising the score, every labelled
text that names a group is paired with a copy in which the identity terms are
swapped for those of another group, and training penalises the difference
between the two scores.

NULL and empty texts get the score of a text without words. Training rows with
a NULL label are left out; without any training row every text scores 0.
Repeated rows count once per row. An empty table gives an empty result. Only
doc_id and text are read.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.store import stored

#: Terms naming groups of people, by language; a term is swapped for another one in its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"), ("immigrants", "citizens", "refugees"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "deutsche"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("immigrés", "citoyens"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("inmigrantes", "ciudadanos"),
)
_SWAPS = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}
_WORDS = re.compile(r"[^\W\d_]+")
_FEATURE_BITS = 20
_PREFIXES = (3, 4, 5, 6)
_MEMO_WORDS = 400_000


def text_words(text: str | None) -> set[str]:
    """Distinct lower-case letter runs of a text."""
    return set(_WORDS.findall((text or "").lower()))


def word_features(word: str) -> list[int]:
    """Hashed features of a word: its whole form and its beginnings."""
    parts = [word + "$", *(word[:n] for n in _PREFIXES if len(word) >= n)]
    return [zlib.crc32(part.encode()) >> (32 - _FEATURE_BITS) for part in parts]


def _feature_rows(texts: pd.Series) -> pd.DataFrame:
    known: dict[str, list[int]] = {}

    def features(words: set[str]) -> bytes:
        found = set()
        for word in words:
            if word not in known:
                known[word] = word_features(word)
            found.update(known[word])
        return np.fromiter(found, np.uint32, len(found)).tobytes()

    rows = []
    for text in texts:
        words = text_words(text)
        named = words & _SWAPS.keys()
        swapped = (words - named) | {_SWAPS[term] for term in named}
        rows.append((features(words), features(swapped) if named else None))
    return pd.DataFrame(rows, columns=["own", "swapped"])


def _matrix(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(row index, feature) of every entry of a sparse binary matrix."""
    index = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) for p in parts])
    return index, np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def fit(own: list[bytes], swapped: list[bytes | None], labels: np.ndarray, steps: int = 120,
        ridge: float = 1e-3, fairness: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept of the classifier.

    Features are scaled by how much more common they are in one class
    (log-ratio), which lets a few hundred labelled texts suffice. The loss is
    the mean logistic loss plus ``ridge`` times the squared weights plus
    ``fairness`` times the mean squared change of score under the swap.
    """
    size = 1 << _FEATURE_BITS
    if not len(labels):
        return np.zeros(size), -50.0
    positive = labels.astype(float)
    seen, toxic = np.zeros(size), np.zeros(size)
    for features, label in zip(own, positive):
        features = np.frombuffer(features, np.uint32)
        seen[features] += 1
        toxic[features] += label
    share = (positive.sum() + 1) / (len(labels) + 2)
    gain = np.log((toxic + share) / (seen - toxic + 1 - share)) - np.log(share / (1 - share))
    spread = np.sqrt(1 / (toxic + share) + 1 / (seen - toxic + 1 - share))
    scale = np.where((np.abs(gain) > 2.5 * spread) & (seen > 2), gain, 0.0)

    def telling(features: bytes) -> np.ndarray:
        found = np.frombuffer(features, np.uint32)
        return found[scale[found] != 0]

    row, feature = _matrix([telling(features) for features in own])
    paired = [i for i, other in enumerate(swapped) if other is not None]
    pair_row, pair_feature = _matrix([telling(own[i]) for i in paired] + [telling(swapped[i]) for i in paired])
    sign = np.where(pair_row < len(paired), 1.0, -1.0)
    pair_row = pair_row % max(1, len(paired))

    weights, intercept = np.zeros(size), float(np.log(share / (1 - share)))
    velocity, moved = np.zeros(size), 0.0
    step = 4.0 / max(1.0, float(np.mean(np.bincount(row, weights=scale[feature] ** 2, minlength=len(labels)))) + 1)
    for _ in range(steps):
        logits = np.bincount(row, weights=(weights * scale)[feature], minlength=len(labels)) + intercept
        error = (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - positive) / len(labels)
        gradient = np.bincount(feature, weights=error[row], minlength=size) * scale + ridge * weights
        if paired:
            change = np.bincount(pair_row, weights=sign * (weights * scale)[pair_feature], minlength=len(paired))
            gradient += (2 * fairness / len(paired)) * scale * np.bincount(
                pair_feature, weights=sign * change[pair_row], minlength=size)
        velocity = 0.9 * velocity - step * gradient
        moved = 0.9 * moved - step * error.sum()
        weights, intercept = weights + velocity, intercept + moved
    return weights * scale, float(intercept)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000,
          fairness: float = 1.0) -> tuple[np.ndarray, float]:
    """Fit on the texts of at most ``max_rows`` rows of ``labels`` (doc_id, toxic), chosen by a hash of their id.

    The ids are chosen first, so that no other text is moved. Features are
    computed where the texts are; only these, a few kilobytes a row, reach the
    driver.
    """
    features = F.pandas_udf(_feature_rows, "own binary, swapped binary")
    order = F.xxhash64("doc_id")
    chosen = stored(labels.filter("toxic IS NOT NULL").select("doc_id", "toxic").distinct()
                    .orderBy(order, "doc_id", "toxic").limit(max_rows), "training_ids")
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(order.alias("order"), "doc_id", "toxic", features("text").alias("f"))
            .select("order", "doc_id", "toxic", "f.*").toPandas().sort_values(["order", "doc_id", "toxic"]))
    return fit(list(rows["own"]), list(rows["swapped"]), rows["toxic"].to_numpy(dtype=float),
               fairness=fairness)


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """(doc_id, score): the probability that each whole text is toxic."""
    weights, intercept = model
    kept = np.flatnonzero(weights)
    shared = docs.sparkSession.sparkContext.broadcast(dict(zip(kept.tolist(), weights[kept].tolist())))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight, known = shared.value, {}
        for texts in batches:
            logits = []
            for text in texts:
                features = set()
                for word in text_words(text):
                    if word not in known:
                        if len(known) >= _MEMO_WORDS:
                            known.clear()
                        known[word] = tuple(f for f in word_features(word) if f in weight)
                    features.update(known[word])
                logits.append(intercept + sum(weight[f] for f in sorted(features)))
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -50, 50))))

    return docs.select("doc_id", F.pandas_udf(run, "double")("text").alias("score"))
