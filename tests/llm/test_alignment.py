import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not os.path.exists(FILES[0]), reason="TOKENIZER_DIR names no tokenizers")


def plain_alignment(rows):
    a_model = Tokenizer.from_file(FILES[0])
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    alphabet = alignment.byte_alphabet()
    texts = {}
    for doc_id, text in rows:
        a = [(i, bytes(alphabet[c] for c in a_model.id_to_token(i)))
             for i in a_model.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[1:-1], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode())
             for i in b_model.encode(text or "") for p in [b_model.id_to_piece(i)]]
        whole = text and all(b"".join(x for _, x in side) == (" " + text).encode() for side in (a, b))
        ends = []
        for side in (a, b) if whole else ([], []):
            at, found = 0, {}
            for k, (i, token) in enumerate(side):
                at += len(token)
                found[at] = k, i
            ends.append(found)
        cuts = sorted(set(ends[0]) & set(ends[1])) if whole else []
        groups, last = [], (-1, -1)
        for cut in cuts:
            here = ends[0][cut][0], ends[1][cut][0]
            groups.append("|".join(",".join(str(i) for i, _ in side[x + 1:y + 1]) for side, x, y in zip((a, b), last, here)))
            last = here
        links = [(ends[0][cut][1], ends[1][cut][1]) for cut in cuts]
        texts[doc_id] = (len(a) if whole else 0, len(b) if whole else 0, ";".join(groups), links)
    count = Counter(link for *_, links in texts.values() for link in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return {d: (n_a, n_b, len(links), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
                hashlib.sha256(groups.encode()).hexdigest() if links else "") for d, (n_a, n_b, groups, links) in texts.items()}


def results(frame):
    return {r["doc_id"]: tuple(r)[1:] for r in alignment.align_tokens(frame, *FILES).collect()}


def test_alignment_equals_one_made_token_by_token(documents):
    rng = random.Random(4)
    words = ["The", "tokenizer", "naïve", "größer", "<|endoftext|>", "  ", "\n\n", "▁", "日本語", "\U0001f600", "</s>", "12,345.67",
             "x" * 40, "don't", "\t", "señal", " ", "<0x41>", "é"]
    rows = [(i, " ".join(rng.choice(words[:7] + words[8:] if i % 9 else words) for _ in range(rng.choice((1, 4, 30, 900)))))
            for i in range(60)] + [(60, "one ▁ two")]
    found, expected = results(documents(rows)), plain_alignment(rows)
    assert found == expected
    assert found[60] == (0, 0, 0, 0, 0, 0, "")


def test_odd_texts(documents, odd_rows):
    rows = [row for row in odd_rows[:-1]]
    frame = documents(rows).withColumn("row", F.lit(1)).withColumn("links", F.lit("x"))
    assert results(frame) == plain_alignment(rows)
    repeated = alignment.align_tokens(documents([(5, "one two"), (5, "one two"), (None, "one")]), *FILES).collect()
    assert sorted(r["count_sum"] for r in repeated) == [3, 5, 5]


def test_a_text_without_any_break(documents):
    found = results(documents([(1, "a" * 300_000), (2, " " * 300_000), (3, "b")]))
    assert found[3][0] == 1 and len(found) == 3


def test_empty_table(documents):
    assert results(documents([])) == {}
