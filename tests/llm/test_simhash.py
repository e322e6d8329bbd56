import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.simhash import connecting, fingerprint, near_duplicates, segments


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    grams = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashed = [xxh64_intdigest(gram.encode(), 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashed) > len(hashed))


def brute_force(rows, distance=4):
    marks = {d: plain_fingerprint(text) for d, text in rows}
    group = {d: d for d in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= distance and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {d: (f"{marks[d]:016x}", group[d]) for d in marks}


def test_groups_equal_those_of_comparing_all_pairs(documents):
    rng = random.Random(5)
    rows = []
    for _ in range(15):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice((2, 5, 60, 200)))]
        for _ in range(rng.randrange(1, 12)):
            edited = list(words)
            for _ in range(rng.choice((0, 1, 1, 3))):
                edited[rng.randrange(len(edited))] = f"New{rng.random()}"
            rows.append((len(rows) + 1, " ".join(edited)))
    rng.shuffle(rows)
    expected = brute_force(rows)
    assert len({g for _, g in expected.values()}) < len(rows) - 20
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(documents(rows)).collect()} == expected


def test_odd_texts(documents, odd_rows):
    found = near_duplicates(documents(odd_rows).withColumn("bits", F.lit(1))).collect()
    assert len(found) == len(odd_rows)
    assert {r["doc_id"]: r["component_id"] for r in found} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8}
    assert {r["fingerprint"] for r in found if r["doc_id"] < 4} == {"0" * 16}


def test_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []


def test_long_texts_are_read_whole():
    words = [f"w{i * i % 7919}" for i in range(40_000)]
    assert fingerprint(" ".join(words).encode()) == plain_fingerprint(" ".join(words))


def test_two_fingerprints_within_the_distance_meet_in_some_segment():
    for count in (10, 10**5, 10**7, 10**11):
        cut = segments(count, 4)
        assert sum(width for _, width, _ in cut) == 64
        assert sum(radius + 1 for _, _, radius in cut) > 4


def test_connecting_links_form_a_spanning_forest():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 500, (2, 40_000))
    keep = a // 50 == b // 50
    a, b = a[keep], b[keep]
    x, y = connecting(500, iter([(a[:100], b[:100]), (a[100:], b[100:])]))
    assert len(x) == 500 - 10
    assert (x // 50 == y // 50).all()
