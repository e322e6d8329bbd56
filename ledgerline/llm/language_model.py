"""Scoring documents with an n-gram language model.

The model is a weighted automaton. Its states are the contexts seen in
training; an arc reads a word that followed the context, and a failure arc
drops the context's first word when the next word never followed it. A text is
scored in one pass from left to right that carries the state along and adds up
the arcs' log-probabilities.

The counts behind the arcs cover the whole training part of the corpus. They
are not shipped to every task: each block of texts gets the part of the
automaton that its own words can reach.

Words are compared with A-Z lower-cased. NULL and empty texts consist of the
end token alone. All words unseen in training share one event. Repeated rows
count once per row. With no training rows, every text has probability 1. An
empty table gives an empty result. Only doc_id and text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import counts
from ledgerline.llm.words import hashes

_END = np.uint64(0x2545F4914F6CDD1D)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_SCORES = ("doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts in a row, each closed by the end token, and the place of each token in its text."""
    parts = []
    for text in texts:
        parts += [hashes(text.lower().split()), np.array([_END])]
    lengths = np.array([len(a) + 1 for a in parts[::2]])
    starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
    tokens = np.concatenate(parts)
    return tokens, np.arange(len(tokens)) - starts


def _grams(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length up to ``order``, the hash of the n-gram that ends at each token."""
    grams = [tokens]
    for _ in range(1, order):
        longer = np.zeros_like(tokens)
        mixed = (grams[-1][:-1] ^ (grams[-1][:-1] >> _HALF)) * _MIX + tokens[1:]
        longer[1:] = mixed ^ (mixed >> _HALF)
        grams.append(longer)
    return grams


def traverse(seen: list[np.ndarray], place: np.ndarray, sums: tuple[int, int, int], prior: float) -> np.ndarray:
    """Log10 probability of every token, given the training count of the n-grams that end at it.

    The state before a token is its longest context seen in training. If the
    token followed that context, its arc weighs the smoothed relative
    frequency; otherwise the failure arc to the shorter context weighs
    prior / (count of the context + prior) and the shorter context's arc is
    added. With these weights the probabilities after every state sum to 1.
    """
    total, _, single = sums
    chance = np.where(seen[0] > 0, seen[0], single + 1) / (total + single + 1)
    for longer, shorter, size in zip(seen[1:], seen, range(1, len(seen))):
        context = np.zeros(len(place))
        context[1:] = shorter[:-1]
        context[place < size] = 0
        followed = np.where(place < size, 0, longer)
        chance = (followed + prior * chance) / (context + prior)
    return np.log10(chance)


def score(docs: DataFrame, training: Column, order: int = 3, prior: float = 20.0) -> DataFrame:
    """Score every whole text with a model of ``order``-grams learned from the rows where ``training`` holds.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-0.1 smoothed single tokens) and score, both log10
    probabilities of the text. ``training`` is a condition on doc_id.
    """
    blocks = counts.block_count(docs)
    blocked = counts.in_blocks(docs, blocks).withColumn("training", F.coalesce(training, F.lit(False)))

    def runs(tokens: np.ndarray, place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: the tokens that end a run of it, the distinct runs, and the place of each token's run."""
        for size, grams in enumerate(_grams(tokens, order)):
            whole = place >= size
            yield whole, *np.unique(counts.short(grams[whole], blocks) if size else grams[whole], return_inverse=True)

    def report(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        tokens, place = _tokens(rows["text"].to_pylist())
        starts = np.flatnonzero(place == 0)
        learn = np.repeat(rows["training"].to_numpy(), np.diff(np.append(starts, len(tokens))))
        return {size: (items, np.bincount(inverse, weights=learn[whole], minlength=len(items)))
                for size, (whole, items, inverse) in enumerate(runs(tokens, place))}

    def scored(rows: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, place = _tokens(rows["text"].to_pylist())
        seen = []
        for size, (whole, items, inverse) in enumerate(runs(tokens, place)):
            at = np.zeros(len(tokens), np.int64)
            at[whole] = counts.answered(answers, size, items, blocks)[inverse]
            seen.append(at)
        sums = tuple(answers[name][0].as_py() for name in counts.SUMS)
        starts = np.flatnonzero(place == 0)
        total, distinct, _ = sums
        base = np.log10((seen[0] + 0.1) / (total + 0.1 * (distinct + 1)))
        return pa.table({
            "doc_id": rows["doc_id"], "n_tokens": pa.array(np.diff(np.append(starts, len(tokens)))),
            "n_known": pa.array(np.add.reduceat((seen[0] > 0).astype(np.int64), starts)),
            "train_tokens": pa.array(np.full(len(starts), total, np.int64)),
            "base_score": pa.array(np.add.reduceat(base, starts)),
            "score": pa.array(np.add.reduceat(traverse(seen, place, sums, prior), starts))})

    reports = counts.reported(blocked, blocks, report)
    answers = counts.totals(reports, blocks).crossJoin(F.broadcast(counts.sums(reports, blocks)))
    return blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scored, _SCORES)
