import random

from ledgerline.llm.similarity_join import near_duplicates


def brute_force(rows, size=5, percent=75):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {d: (len(sets[d]), group[d]) for d in sets}


def edited(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_groups_equal_those_of_comparing_all_pairs(documents):
    rng = random.Random(3)
    rows = []
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice((4, 6, 30, 80)))]
        rows += [(len(rows) + 1 + i, edited(base, rng.choice((0, 0, 1, 2, 3)), rng)) for i in range(rng.randrange(1, 9))]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents(rows)).collect()}
    assert found == brute_force(rows)


def test_odd_texts(documents, odd_rows):
    found = near_duplicates(documents(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    groups = {r["doc_id"]: r["component_id"] for r in found}
    assert groups == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8}


def test_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []
