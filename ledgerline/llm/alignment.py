"""Aligning the tokens that two tokenizers cut a text into.

Both tokenizers cover the same bytes. Where a token of each ends at the same
byte, the text is cut: the tokens since the last cut form a group, and the two
tokens that end there are linked.

Texts are merged in lockstep. One vector holds, for every text of a batch, the
next token of tokenizer A and of tokenizer B; each step moves the pointer whose
token ends first, or both and records a cut. Texts that are through drop out.
A long text is dealt to many such lanes: where a lane starts follows from a
byte position alone.

How often two ids are linked is counted over the whole corpus, and every text is
told how its own links fare in that count.

Texts that are NULL, empty or not given back whole by a tokenizer have no
tokens. Repeated rows count once per row. An empty table gives an empty result.
Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.lookups import looked_up
from ledgerline.llm.store import stored

#: How the byte-level tokenizer cuts text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LANE_TOKENS = 256
_TOGETHER_BYTES = 2_000_000
_HEAVY_PAIRS = 500_000
_ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "links array<struct<pair: long, times: int>>")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE (A) and a SentencePiece model (B), with the bytes of every token."""

    def __init__(self, byte_bpe: str, piece_model: bytes):
        alphabet = byte_alphabet()
        model = json.loads(byte_bpe)
        special = {token["id"] for token in model["added_tokens"]}
        vocabulary = {bytes(alphabet[c] for c in token): i for token, i in model["model"]["vocab"].items()
                      if i not in special}
        self._a = tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        found = dict(zip(vocabulary.values(), vocabulary))
        self.a_bytes = pa.array([found.get(i, b"") for i in range(1 + max(found))], pa.large_binary())
        pieces = range(self._b.get_piece_size())
        self.b_bytes = pa.array([bytes([int(self._b.id_to_piece(i)[1:-1], 16)]) if self._b.is_byte(i) else
                                 self._b.id_to_piece(i).replace("▁", " ").encode() for i in pieces], pa.large_binary())
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        #: Every id in decimal, followed by each of the marks that may stand after it.
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in ids], pa.large_string())

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        return ([self._a.encode_ordinary(" " + text) for text in texts], self._b.encode(texts, num_threads=1))


def _flat(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and where each text's ids begin and end."""
    bounds = np.concatenate([[0], np.cumsum([len(ids) for ids in encoded])]).astype(np.int64)
    return np.fromiter(chain.from_iterable(encoded), np.int64, bounds[-1]), bounds


def merge(a_ends: np.ndarray, b_ends: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """For each A token, the B token that ends at the same byte, or -1.

    ``a_ends`` and ``b_ends`` are byte positions over a row of texts. The A
    tokens are cut into lanes that start at ``lanes``; all lanes advance together.
    """
    partner = np.full(len(a_ends), -1, np.int64)
    a, a_stop = lanes[:-1].copy(), lanes[1:]
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), "right")
    b_stop = np.full(len(a), len(b_ends))
    while len(a):
        x, y = a_ends[a], b_ends[b]
        cut = x == y
        partner[a[cut]] = b[cut]
        a += x <= y
        b += y <= x
        on = (a < a_stop) & (b < b_stop)
        if not on.all():
            a, b, a_stop, b_stop = a[on], b[on], a_stop[on], b_stop[on]
    return partner


def _interleaved(a_ids: np.ndarray, b_ids: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray, size: int) -> np.ndarray:
    """All ids group by group, those of A first, raised by ``size`` at the end of A's part and by 2 * ``size`` at B's."""
    a_group, b_group = (np.cumsum(cut) - cut for cut in (a_cut, b_cut))
    a_before, b_before = (np.concatenate([[0], np.cumsum(np.bincount(group))]) for group in (a_group, b_group))
    order = np.empty(len(a_ids) + len(b_ids), np.int64)
    order[np.arange(len(a_ids)) + b_before[a_group]] = a_ids + size * a_cut
    order[np.arange(len(b_ids)) + a_before[b_group + 1]] = b_ids + 2 * size * b_cut
    return order


def align(texts: list[str], tokenizers: TokenizerPair) -> Iterator[tuple]:
    """Per text: numbers of A tokens, B tokens, groups and links, digest of the groups, and A and B ids of the links."""
    encoded = tokenizers.encode(texts)
    wanted = [b" " + text.encode() if text else b"" for text in texts]
    (a_ids, a_at), (b_ids, b_at) = map(_flat, encoded)
    joined = []
    for ids, at, table in ((a_ids, a_at, tokenizers.a_bytes), (b_ids, b_at, tokenizers.b_bytes)):
        _, places, data = table.take(pa.array(ids)).buffers() if len(ids) else (None, np.zeros(1, np.int64), b"")
        joined.append((np.frombuffer(places, np.int64)[:len(ids) + 1], memoryview(data or b"")))
    whole = np.array([all(data[ends[at[i]]:ends[at[i + 1]]].tobytes() == text for (ends, data), at in zip(joined, (a_at, b_at)))
                      and bool(text) for i, text in enumerate(wanted)], bool)
    kept = []
    for ids, at, table in ((a_ids, a_at, tokenizers.a_bytes), (b_ids, b_at, tokenizers.b_bytes)):
        counts = np.diff(at)
        ids = ids[np.repeat(whole, counts)]
        kept.append((ids, np.concatenate([[0], np.cumsum(counts * whole)]),
                     np.cumsum(pc.binary_length(table).to_numpy()[ids])))
    (a_ids, a_at, a_ends), (b_ids, b_at, b_ends) = kept
    if not len(a_ids):
        yield from ((0, 0, 0, 0, "", a_ids, b_ids) for _ in texts)
        return
    lanes = np.unique(np.concatenate([a_at, np.arange(0, len(a_ids), _LANE_TOKENS)]))
    partner = merge(a_ends, b_ends, lanes)
    a_cut = partner >= 0
    b_cut = np.zeros(len(b_ids), bool)
    b_cut[partner[a_cut]] = True
    order = _interleaved(a_ids, b_ids, a_cut, b_cut, len(tokenizers.written) // 3)
    _, places, data = tokenizers.written.take(pa.array(order)).buffers()
    places, data = np.frombuffer(places, np.int64), memoryview(data)
    cuts = np.concatenate([[0], np.cumsum(a_cut)])
    linked_a, linked_b = a_ids[a_cut], b_ids[partner[a_cut]]
    for i in range(len(texts)):
        n_a, n_b = int(a_at[i + 1] - a_at[i]), int(b_at[i + 1] - b_at[i])
        first, last = cuts[a_at[i]], cuts[a_at[i + 1]]
        groups = data[places[a_at[i] + b_at[i]]:places[a_at[i + 1] + b_at[i + 1]] - 1] if n_a else b""
        yield (n_a, n_b, int(last - first), int(last - first), hashlib.sha256(groups).hexdigest() if n_a else "",
               linked_a[first:last], linked_b[first:last])


#: One pair per worker process: loading takes longer than a small task.
_loaded: dict[tuple[str, str], TokenizerPair] = {}


def aligned(docs: DataFrame, byte_bpe_path: str, piece_model_path: str) -> DataFrame:
    """Every text's alignment with its distinct links, an id pair being a * 2**32 + b, and how often each occurs."""
    with open(byte_bpe_path, encoding="utf-8") as a, open(piece_model_path, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    key = byte_bpe_path, piece_model_path

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _loaded:
            _loaded[key] = TokenizerPair(*files.value)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            ends = np.cumsum([len(text) for text in texts])
            bounds = [0, *(np.flatnonzero(np.diff(ends // _TOGETHER_BYTES)) + 1).tolist(), len(texts)]
            for start, end in zip(bounds, bounds[1:]):
                yield described(batch.slice(start, end - start), list(align(texts[start:end], _loaded[key])))

    def described(batch: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
        pairs = [np.unique(a << 32 | b, return_counts=True) for *_, a, b in found]
        places = np.concatenate([[0], np.cumsum([len(p) for p, _ in pairs])])
        links = pa.StructArray.from_arrays([pa.array(np.concatenate([p for p, _ in pairs]), pa.int64()),
                                            pa.array(np.concatenate([n for _, n in pairs]), pa.int32())], ["pair", "times"])
        counts = [pa.array([row[i] for row in found], pa.int64()) for i in range(4)]
        return pa.record_batch([batch["row"], batch["doc_id"], *counts, pa.array([row[4] for row in found], pa.string()),
                                pa.ListArray.from_arrays(pa.array(places, pa.int32()), links)],
                               ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(run, _ALIGNED)


def pair_counts(found: DataFrame) -> DataFrame:
    """(pair, linked, best): how often two ids are linked in the corpus, and whether no A id is linked more with that B id."""
    pairs = (found.select(F.explode("links").alias("l")).groupBy("l.pair").agg(F.sum("l.times").alias("linked"))
             .withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))))
    pairs = stored(pairs, "pairs")
    most = pairs.groupBy("b").agg(F.max("linked").alias("most"))
    return stored(pairs.join(F.broadcast(most), "b").select("pair", "linked", (F.col("linked") == F.col("most")).alias("best")),
                  "pair_counts")


def align_tokens(docs: DataFrame, byte_bpe_path: str, piece_model_path: str) -> DataFrame:
    """Align every whole text and rate its links.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose ids are
    linked as often as any with that B id), count_sum (corpus-wide counts of
    all its links) and groups_sha256, the digest of ``a1,a2|b1;a3|b2,b3``.
    """
    found = stored(aligned(docs, byte_bpe_path, piece_model_path), "aligned")
    links = found.select("row", F.explode("links").alias("l")).select("row", "l.*")
    rated = (looked_up(links, pair_counts(found), "pair", "linked", _HEAVY_PAIRS).groupBy("row")
             .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                  F.sum(F.col("times") * F.col("linked")).alias("count_sum")))
    return (found.drop("links").join(rated, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
