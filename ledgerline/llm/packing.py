"""Packing tokenized documents into fixed-length training sequences.

Best fit is planned over the histogram of piece lengths, not over pieces:
the histogram has at most ``max_length`` entries however large the corpus is,
so planning costs the same for a thousand documents as for a trillion. Each
piece then takes the planned slot of its rank among the pieces of its length,
by a join.

NULL and empty texts hold only the closing token and are packed like any
other document. Repeated rows are packed once per row. An empty table gives
an empty result. Only ``doc_id`` and ``text`` are read, whatever other columns
the table has.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.alignment import byte_alphabet
from ledgerline.llm.store import stored

_PIECES = "array<struct<piece int, start long, length long, ids_crc32 long>>"
_SLOTS = pa.schema([("slice", pa.int32()), ("length", pa.int64()), ("rank_from", pa.int64()), ("rank_to", pa.int64()),
                    ("shift", pa.int64()), ("offset", pa.int64())])
_BUCKET_PIECES = 50_000
_SLICE_SEQUENCES = 1000
_MOST_SLICES = 64
_TOGETHER_BYTES = 4_000_000
_END = "</w>"
_SIGNS = "".join(c for c in string.punctuation if c != "'")
#: Lower-case Latin, Greek and Cyrillic letters, which no normalization changes, and any ASCII signs but apostrophes behind.
_PLAIN = f"^[a-zß-öø-ÿąćčďęěğıłńňőœřśşšťůűźżžά-ώа-џ]+[{re.escape(_SIGNS)}]*$"
_SIGN_RUN = re.compile(f"[{re.escape(_SIGNS)}]+")


def _lower(text: bytes) -> bytes:
    """``text`` with A-Z lower-cased, but for words that may hold special tokens."""
    if b"<|" not in text:
        return text.lower()
    return b" ".join(word if b"<|" in word else word.lower() for word in text.split())


class WordTokenizer:
    """Token ids of texts under a lower-casing tokenizer that never joins across white space.

    Texts are handled some megabytes at a time, and each distinct word of them
    is tokenized once. Words of common lower-case letters, with or without
    signs behind, are tokenized together by merge ranks alone; a space stands
    for the mark that ends a word. All other words take the tokenizer's own,
    slower way. Nothing is kept from one part to the next. Only words with
    ``<|`` keep their capitals: a special token is one in lower case alone.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        alphabet, vocabulary = byte_alphabet(), self._tokenizer.get_vocab(with_added_tokens=False)
        endings = {token: len(token) > len(_END) and token.endswith(_END) for token in vocabulary}
        ranks = {bytes(alphabet[c] for c in token.removesuffix(_END if ends else "")) + b" " * ends: vocabulary[token]
                 for token, ends in endings.items()}
        self._ranked = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self._ends = np.zeros(1 + max(vocabulary.values()), bool)
        self._ends[[vocabulary[token] for token, ends in endings.items() if ends]] = True

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Ids of words that match ``_PLAIN``."""
        joined = pc.binary_join(pa.LargeListArray.from_arrays([0, len(words)], words), pa.scalar(" ", words.type))[0].as_py()
        text = _SIGN_RUN.sub(r" \g<0>", joined) + " "
        ids = self._ranked.encode_to_numpy(text).astype("<u4", copy=False)
        signed = pc.not_equal(words, pc.ascii_rtrim(words, _SIGNS)).to_numpy(zero_copy_only=False)
        ends = np.flatnonzero(self._ends[ids])[np.cumsum(1 + signed) - 1] + 1
        places = np.concatenate([[0], 4 * ends]).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(places), pa.py_buffer(ids)])

    def _encode(self, words: pa.Array) -> pa.Array:
        """Ids of each word, as little-endian unsigned 32-bit integers."""
        plain = pc.match_substring_regex(words, _PLAIN)
        known, rest = words.filter(plain), words.filter(pc.invert(plain))
        encoded = self._tokenizer.encode_batch_fast(rest.to_pylist(), add_special_tokens=False)
        parts = [pa.array([np.array(e.ids, "<u4").tobytes() for e in encoded], pa.large_binary())]
        if len(known):
            parts.append(self._encode_plain(known))
        plain = plain.to_numpy(zero_copy_only=False)
        return pa.concat_arrays(parts).take(pa.array(np.where(plain, len(rest) + np.cumsum(plain), np.cumsum(~plain)) - 1))

    def _encode_together(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each text; every distinct word of them all is tokenized once."""
        split = pc.ascii_split_whitespace(pa.array([_lower(text) for text in texts], pa.binary()).cast(pa.large_string()))
        coded = split.flatten().dictionary_encode()
        if not len(coded):
            yield from (b"" for _ in texts)
            return
        ids = self._encode(coded.dictionary).take(coded.indices)
        _, places, data = ids.buffers()
        bounds = np.frombuffer(places, np.int64)[split.offsets.to_numpy()].tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield data[start:end].to_pybytes()

    def encode_all(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        together, size = [], 0
        for text in texts:
            together.append(text)
            size += len(text)
            if size >= _TOGETHER_BYTES:
                yield from self._encode_together(together)
                together, size = [], 0
        yield from self._encode_together(together)


#: One tokenizer per worker process, as it takes long to load.
_tokenizers: dict[str, WordTokenizer] = {}


def pieces(docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int = 0,
           keep: tuple[Column, ...] = ()) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and ``end_id``, cut at ``max_length``.

    The checksum covers the piece's ids as little-endian unsigned 32-bit
    integers. ``keep`` are further columns of the document to carry along.
    """
    end = np.array([end_id], "<u4").tobytes()
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf(_PIECES)
    def cut(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if tokenizer_path not in _tokenizers:
            _tokenizers[tokenizer_path] = WordTokenizer(definition.value)
        tokenizer = _tokenizers[tokenizer_path]
        for batch in texts:
            out = []
            for encoded in tokenizer.encode_all([text or b"" for text in batch]):
                ids = encoded + end
                out.append([(k, k * max_length, len(part) // 4, zlib.crc32(part))
                            for k, part in enumerate(ids[at:at + 4 * max_length]
                                                     for at in range(0, len(ids), 4 * max_length))])
            yield pd.Series(out)
        # The process goes on to other work, which needs the memory that Arrow would keep for itself.
        pa.default_memory_pool().release_unused()

    found = docs.select("doc_id", *keep, cut(F.col("text").cast("binary")).alias("pieces"))
    # Every document has a piece. A plain explode would filter for that first, and so tokenize every text twice.
    return (found.select(*found.columns[:-1], F.explode_outer("pieces").alias("p"))
            .select(*found.columns[:-1], "p.piece", "p.start", "p.length", "p.ids_crc32"))


def plan_slots(histogram: dict[int, int], max_length: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a length histogram.

    Returns runs (length, first_rank, count, first_sequence, offset): the
    pieces of that length with ranks first_rank to first_rank + count - 1 take
    offset ``offset`` in the sequences numbered from first_sequence on, one
    each. Sequences filled alike stay together as one group (first, count), so
    the work depends on the number of distinct lengths only.
    """
    open_groups: dict[int, list[tuple[int, int]]] = defaultdict(list)
    runs, next_sequence = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = min((r for r, groups in open_groups.items() if r >= length and groups), default=None)
            if room is None:
                per_sequence = max_length // length
                group = (next_sequence, -(-left // per_sequence))
                next_sequence += group[1]
                open_groups[max_length].append(group)
                continue
            first, count = open_groups[room].pop()
            used = min(count, left)
            runs.append((length, rank, used, first, max_length - room))
            if used < count:
                open_groups[room].append((first + used, count - used))
            if room > length:
                open_groups[room - length].append((first, used))
            rank, left = rank + used, left - used
    return runs


def _ranked(found: DataFrame, slices: int) -> DataFrame:
    """Add each piece's slice of the training order and its rank (from 0) among the pieces of its length there.

    One length may hold most pieces, so ranks are counted within parts of the
    order and shifted by the sizes of the parts before.
    """
    through = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    parts = (found.groupBy("part").agg(F.sum("length").alias("tokens"))
             .select("part", F.floor(slices * F.coalesce(F.sum("tokens").over(through), F.lit(0))
                                     / F.sum("tokens").over(everything)).cast("int").alias("slice")))
    before = Window.partitionBy("slice", "length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (found.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")).join(parts, "part")
               .select("part", "length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    inside = Window.partitionBy("length", "part").orderBy("place", "doc_id", "piece", "ids_crc32")
    return (found.withColumn("at", F.row_number().over(inside)).join(offsets, ["part", "length"])
            .withColumn("rank", F.col("earlier") + F.col("at") - 1).drop("earlier", "at"))


def pack(docs: DataFrame, tokenizer_path: str, max_length: int = 2048,
         order: tuple[Column, Column] | None = None, slice_sequences: int = _SLICE_SEQUENCES) -> DataFrame:
    """Place every document in as few sequences of at most ``max_length`` tokens as best fit finds.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset).
    The plan is made on at most ``max_length`` counts a slice; only it passes
    through the driver.

    ``order`` is the training order of ``docs``: a part, of some thousand
    documents, and the place in it. It is cut into at most 64 slices of about
    ``slice_sequences`` sequences or more, packed one after the other, so that
    early documents lie in sequences with small numbers.
    """
    spark = docs.sparkSession
    part, place = order or (F.lit(0), F.lit(0))
    found = stored(pieces(docs, tokenizer_path, max_length, keep=(part.alias("part"), place.alias("place"))), "pieces")
    count, tokens = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    slices = max(1, min(_MOST_SLICES, tokens // (slice_sequences * max_length))) if order else 1
    if not order:
        found = found.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1 + count // _BUCKET_PIECES)))
    ranked = stored(_ranked(found, slices), "ranked")
    histograms: dict[int, dict[int, int]] = defaultdict(dict)
    for row in ranked.groupBy("slice", "length").count().collect():
        histograms[row["slice"]][row["length"]] = row["count"]
    runs, first = [], 0
    for number, histogram in sorted(histograms.items()):
        planned = plan_slots(histogram, max_length)
        runs += [(number, length, rank, rank + count, first + sequence - rank, offset)
                 for length, rank, count, sequence, offset in planned]
        first += max(sequence + count for _, _, count, sequence, _ in planned)
    # From an Arrow table, Spark reads the plan without Python processes on the executors.
    slots = spark.createDataFrame(pa.Table.from_pylist([dict(zip(_SLOTS.names, run)) for run in runs], _SLOTS))
    return (ranked.join(F.broadcast(slots), (ranked["slice"] == slots["slice"]) & (ranked["length"] == slots["length"])
                        & (ranked["rank"] >= slots.rank_from) & (ranked["rank"] < slots.rank_to))
            .select("doc_id", "piece", "start", ranked["length"], "ids_crc32",
                    (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset"))
