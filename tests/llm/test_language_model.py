import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.language_model import score

ROWS = [(1, "the cat sat on the mat"), (2, "The cat ran"), (3, "a dog sat"), (4, "the cat sat"), (5, "zebra the"), (6, None)]


def expected(order, prior):
    """The same model from plain dictionaries; ids up to 3 are the training part."""
    texts = {d: (*(t or "").lower().split(), "</s>") for d, t in ROWS}
    seen = Counter(texts[d][at:at + size] for d in texts if d <= 3
                   for size in range(1, order + 1) for at in range(len(texts[d]) - size + 1))
    words = {run: n for run, n in seen.items() if len(run) == 1}
    total, single = sum(words.values()), sum(n == 1 for n in words.values())
    out = {}
    for d, text in texts.items():
        value = 0.0
        for at in range(len(text)):
            chance = (seen[text[at:at + 1]] or single + 1) / (total + single + 1)
            for start in range(at - 1, max(at - order, -1), -1):
                chance = (seen[text[start:at + 1]] + prior * chance) / (seen[text[start:at]] + prior)
            value += math.log10(chance)
        base = sum(math.log10((seen[w,] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in text)
        out[d] = (len(text), sum(seen[w,] > 0 for w in text), total, base, value)
    return out


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_a_model_of_dictionaries(documents, order):
    found = {r["doc_id"]: tuple(r)[1:] for r in score(documents(ROWS), F.col("doc_id") <= 3, order, 2.0).collect()}
    for doc_id, values in expected(order, 2.0).items():
        assert found[doc_id] == pytest.approx(values)


def test_two_words_of_context_count_unless_told_otherwise(documents):
    rows = [(1, "a b c"), (2, "x b d"), (3, "a b c"), (4, "x b c")]
    found = {r["doc_id"]: r["score"] for r in score(documents(rows), F.col("doc_id") <= 2, prior=2.0).collect()}
    # Both texts have word pairs seen once each; only "a b c" was seen as a whole.
    assert found[3] > found[4] + 0.1


def test_odd_texts_and_no_training_rows(documents, odd_rows):
    found = score(documents(odd_rows), F.lit(False)).collect()
    assert len(found) == len(odd_rows)
    assert all(r["train_tokens"] == 0 and r["base_score"] == 0 and r["score"] == 0 for r in found)
    assert score(documents([]), F.lit(True)).collect() == []
