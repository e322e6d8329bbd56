import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.llm import spelling
from ledgerline.llm.lookups import looked_up


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_counts(rows, one_in):
    words = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            check = zlib.crc32(f"{doc_id}:{run}".encode())
            at = check % len(run)
            words[run[:at] + run[at + 1:] if check % one_in == 0 else run] += 1
    return {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}


def plain_variants(words):
    form = {}
    for w, n in words.items():
        close = sorted((-m, o) for o, m in words.items() if near(w, o))
        best = close[0] if close and -close[0][0] >= 2 * n else (None, None)
        form[w] = len(close), best[1], best[0] and -best[0]
    found = {}
    for w, n in words.items():
        root = w
        while form[root][1]:
            root = form[root][1]
        found[w] = (n, *form[w], root)
    return found


def made_rows():
    rng = random.Random(2)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(4, 9))) for _ in range(250)]
    words += ["prefix" + "".join(rng.choice("xy") for _ in range(6)) for _ in range(60)] + ["q" * 300, "q" * 301]
    return [(i, " ".join(rng.choice(words).title() for _ in range(400)) + " 1x " + "q" * (300 + i % 2)) for i in range(40)]


def test_variants_equal_those_of_comparing_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(spelling, "_TILE", 16)
    rows = made_rows()
    words = spelling.word_counts(documents(rows), slip_one_in=7)
    expected = plain_counts(rows, 7)
    assert {r["word"]: r["n"] for r in words.collect()} == expected
    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling.variants(words).collect()}
    assert found == plain_variants(expected)
    assert any(row[2] and row[2] != row[4] for row in found.values())


def test_odd_texts(documents, odd_rows):
    found = spelling.variants(spelling.word_counts(documents(odd_rows))).collect()
    assert [tuple(r) for r in found] == []
    rows = odd_rows + [(9, "Colour colour COLOUR colour colour colour color color color"), (None, "colour")]
    frame = documents(rows).withColumn("word", F.col("text")).withColumn("n", F.lit(1))
    found = {r["word"]: (r["n"], r["form"], r["root"]) for r in spelling.variants(spelling.word_counts(frame)).collect()}
    assert found == {"colour": (7, None, "colour"), "color": (3, "colour", "colour")}


def test_empty_table(documents):
    assert spelling.variants(spelling.word_counts(documents([]))).collect() == []


def test_lookup_finds_every_row_whatever_the_weight(spark):
    rows = spark.range(3000).selectExpr("CASE WHEN id < 2000 THEN 0 ELSE id END AS k", "id")
    table = rows.groupBy("k").count().selectExpr("k", "count AS n", "k * 2 AS twice")
    found = looked_up(rows, table, "k", "n", heavy=10)
    assert found.count() == 3000
    assert found.filter("twice <> 2 * k").count() == 0
