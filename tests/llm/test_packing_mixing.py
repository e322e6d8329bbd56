import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import mixing, packing


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_exactly_the_tokens_of_each_text(documents, odd_rows, tokenizer_path):
    tokenizer, limit = Tokenizer.from_file(tokenizer_path), 512
    rows = odd_rows + [(9, "Don't stop. İstanbul's étude, <|endoftext|> 12,5.. (ok)."), (10, "a" * 5000),
                       (11, "A <|ENDOFTEXT|> B<|endoftext|>C")]
    found = packing.pack(documents(rows), tokenizer_path, limit).collect()
    for doc_id, text in dict(rows).items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        copies = sum(r[0] == doc_id for r in rows)
        pieces = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found if r["doc_id"] == doc_id)
        assert pieces == [(k, k * limit, len(ids[at:at + limit]), zlib.crc32(ids[at:at + limit].tobytes()))
                          for k, at in enumerate(range(0, len(ids), limit)) for _ in range(copies)]
    ends = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= limit
    assert packing.pack(documents([]), tokenizer_path).collect() == []


def test_each_text_is_tokenized_once(documents, tokenizer_path):
    plan = packing.pieces(documents([(1, "two words")]), tokenizer_path, 64)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_words_of_every_kind_get_the_tokenizers_ids_and_leave_no_memory(tokenizer_path):
    rng, tokenizer = random.Random(3), Tokenizer.from_file(tokenizer_path)
    letters = "aeiounrstl" * 3 + "bcdfghjkmpqvwxyzßàéîñöøÿąčěğıłńőœřśşšťůűźżžάέςσώабвжяёіџ"
    others = "AÉΣЖ0123456789'-_.,;:!?()\"“”…—€\u0301\u00ad\u00a0\u2003中文かな한عहि\U0001f600"
    words = ["".join(rng.choices(letters, k=rng.randrange(1, 14))) + rng.choice(("", "", ".", ",", "..", ",$$", "!?", "<|", "\\]^-"))
             for _ in range(20_000)]
    words += ["".join(rng.choices(letters + others * 2, k=rng.randrange(1, 9))) for _ in range(20_000)]
    texts = [" ".join(words[i:i + 100]) for i in range(0, len(words), 100)]
    with open(tokenizer_path, encoding="utf-8") as file:
        ours = packing.WordTokenizer(file.read())
    before = pa.total_allocated_bytes()
    found = [np.frombuffer(ids, "<u4").tolist() for ids in ours.encode_all([text.encode() for text in texts])]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert pa.total_allocated_bytes() == before


def test_early_documents_lie_in_early_sequences(documents, tokenizer_path):
    rows = documents([(i, "word " * (i * 7 % 40)) for i in range(2000)])
    found = packing.pack(rows, tokenizer_path, 100, (F.floor(F.col("doc_id") / 50), F.col("doc_id")), 10).collect()
    ends, last = {}, 0
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        assert r["doc_id"] > last - 150
        last = max(last, r["doc_id"])
    assert len(found) == 2000 and max(ends.values()) <= 100


def test_plan_fills_sequences_best_fit_first():
    runs = packing.plan_slots({7: 2, 3: 3, 1: 1}, 10)
    assert sum(count for _, _, count, _, _ in runs) == 6
    sequences = {first + i for _, _, count, first, _ in runs for i in range(count)}
    assert len(sequences) == 3


def test_sources_reach_their_targets(documents):
    rows = [(i, "w " * (1 + i % 7), None, source) for i, source in
            enumerate(["a"] * 300 + ["b"] * 300 + ["c"] * 900 + [None] * 50)]
    found = mixing.assign_positions(documents(rows)).collect()
    by_source = {}
    for r in found:
        entry = by_source.setdefault(rows[r["doc_id"]][3], [0, r["target"], r["source_size"]])
        entry[0] += r["taken"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        assert all(0 <= p <= 1 for p in r["positions"])
    assert all(abs(taken - target) <= 7 and target <= 2 * size for taken, target, size in by_source.values())
    assert sum(t for _, t, _ in by_source.values()) == pytest.approx(1.5 * sum(s for _, _, s in by_source.values()))
    assert found == mixing.assign_positions(documents(rows)).collect() or sorted(found) == sorted(
        mixing.assign_positions(documents(rows)).collect())


def test_every_row_keeps_its_own_place_in_the_mix(documents):
    rows = documents([(None, "a a a"), (1, "b b"), (1, "c c c c"), (2, "d"), (2, "d")])
    mixed = [r["text"] for r in mixing.training_order(rows).collect()]
    assert set(mixed) == {"a a a", "b b", "c c c c", "d"}
    assert len(mixed) == sum(len(r["positions"]) for r in mixing.assign_positions(rows).collect())


def test_mixing_odd_rows(documents, odd_rows):
    assert mixing.assign_positions(documents(odd_rows)).count() == len(odd_rows)
    assert mixing.training_order(documents(odd_rows)).columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert mixing.assign_positions(documents([])).collect() == []
