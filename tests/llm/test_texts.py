import hashlib
import itertools
import random
import time

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerline.llm import chat_format, fingerprints, html_text, line_dedup, quality_rules, toxicity

PASSAGE = " ".join(f"p{i}" for i in range(30))
SECOND = " ".join(f"q{i}" for i in range(25))


def test_only_later_copies_of_long_passages_go(documents):
    rows = [(1, f"intro one\n{PASSAGE}\n{SECOND}\nend"), (2, f"other\n{PASSAGE}\n\n{SECOND}\nlast"),
            (3, f"{PASSAGE}\nalone is short"), (4, f"{SECOND} {PASSAGE}"), (5, f"{SECOND} {PASSAGE}")]
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.drop_repeated_passages(documents(rows)).collect()}
    assert found[2] == ("other\nlast", 3)
    assert found[5] == ("", 1)
    assert all(found[d] == (rows[d - 1][1], 0) for d in (1, 3, 4))


def test_passages_inside_lines_go(documents):
    shared = " ".join(f"s{i}" for i in range(54))
    rows = [(None, "no id"), (1, f"before {shared} after\nend"), (2, f"one\ntwo {shared.replace('s30 ', 's30  ')} three\nfour"),
            (3, f"{shared}\n{PASSAGE}"), (4, " ".join(f"s{i}" for i in range(3, 52)) + " short"),
            (5, f"x {shared}\nkept\n{shared} y"), (6, f"x {shared}\nkept\n{shared} y"),
            (7, f"own {PASSAGE} {SECOND}\n{PASSAGE} {SECOND} tail"), (8, "other text"), (8, f"{shared} z"),
            (9, " ".join(f"t{i % 60}" for i in range(150)))]
    found = {(r["doc_id"], r["text"], r["removed_lines"]) for r in line_dedup.drop_repeated_passages(documents(rows)).collect()}
    assert found == {(None, "no id", 0), (1, rows[1][1], 0), (2, "one\ntwo three\nfour", 1), (3, PASSAGE, 1), (4, rows[4][1], 0),
                     (5, "x\nkept\ny", 2), (6, "", 3), (7, f"own {PASSAGE} {SECOND}\ntail", 1), (8, "other text", 0), (8, "z", 1), (9, " ".join(f"t{i}" for i in range(60)), 1)}


def test_other_columns_keep_their_names_and_values(documents):
    rows = [(1, PASSAGE + SECOND), (2, PASSAGE + SECOND)]
    named = documents(rows).select("*", *[F.lit(name).alias(name) for name in ("firsts", "row", "cut", "document", "place")])
    found = line_dedup.drop_repeated_passages(named, count_as="lines").orderBy("doc_id").collect()
    assert [(r["firsts"], r["row"], r["cut"], r["document"], r["place"]) for r in found] == 2 * [
        ("firsts", "row", "cut", "document", "place")]
    assert [r["lines"] for r in found] == [0, 1]


def test_deleted_words_equal_a_comparison_of_all_windows(documents):
    rng = random.Random(3)
    source = [f"v{i}" for i in range(300)]
    rows, seen, expected = [], set(), {}
    for doc_id in range(40):
        words = []
        for part in range(3):
            start, size = rng.randrange(230), rng.randrange(40, 70)
            words += [f"d{doc_id}p{part}", *source[start:start + size]]
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        gone = {i + j for i, window in enumerate(windows) if window in seen for j in range(50)}
        seen.update(windows)
        rows.append((doc_id, " ".join(words)))
        expected[doc_id] = [word for i, word in enumerate(words) if i not in gone]
    found = {r["doc_id"]: r["text"].split() for r in line_dedup.drop_repeated_passages(documents(rows)).collect()}
    assert found == expected


def test_texts_are_cut_once_whatever_is_filtered_afterwards(documents):
    found = line_dedup.drop_repeated_passages(documents([(1, PASSAGE + SECOND), (2, PASSAGE + SECOND), (3, "other")]))
    kept = found.filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {r["doc_id"] for r in kept.collect()} == {1, 3}


def test_line_dedup_odd_rows(documents, odd_rows):
    found = line_dedup.drop_repeated_passages(documents(odd_rows)).collect()
    kept = {8: " ".join(f"w{i}" for i in range(977))}  # the long text says the same 977 words again and again
    assert sorted((r["doc_id"], r["text"] or "") for r in found) == sorted((d, kept.get(d, t or "")) for d, t in odd_rows)
    assert line_dedup.drop_repeated_passages(documents([])).collect() == []


def test_quality_measures_and_group_thresholds(documents, odd_rows):
    clean = [(i, " ".join(f"word{(i * 31 + j * j) % 997}" for j in range(40)), "en", "web") for i in range(100, 180)]
    junk = (1, " ".join(f"#x{j}#" for j in range(40)), "en", "web")
    again = (2, "one two three four five six seven eight " * 5, "en", "web")
    found = {r["doc_id"]: r for r in quality_rules.judge(documents([*clean, junk, again])).collect()}
    assert all(found[d]["kept"] for d, *_ in clean)
    assert not found[1]["kept"] and not found[1]["base_failed"] and found[1]["n_symbols"] == 80
    assert found[2]["base_failed"] and found[2]["n_repeat_words"] == 40
    assert quality_rules.judge(documents(odd_rows)).count() == len(odd_rows)
    assert quality_rules.judge(documents([])).collect() == []


def test_fingerprints_stay_close_under_edits():
    rng = random.Random(5)
    text, other = ("".join(rng.choice("abcdefgh stuvwxyz") for _ in range(3000)).encode() for _ in range(2))
    near, far = fingerprints.digest(text[:-400] + other[:400]), fingerprints.digest(other)
    own = pd.Series([fingerprints.digest(text)] * 3)
    same, edited, unlike = fingerprints.likenesses(own, pd.Series([own[0], near, far]))
    assert same == 1 and 1 > edited > 0.5 > unlike >= 0
    assert fingerprints.digest(b"") == fingerprints.digest(b"") != fingerprints.digest(b"abcdef")


def test_chat_layouts_and_round_trip(spark):
    # Made-up chats; their texts imitate template marks to test the escaping.
    tricky = "<|end|>\\p a|b \\b \\### </turn>"
    records = spark.createDataFrame([
        (1, [("user", tricky), ("assistant", tricky)], None, None, None), (2, None, "hi", "there", None),
        (3, None, None, None, "unknown"), (4, [(None, None)], None, None, None), (5, [], "hi", None, None)],
        "id int, messages array<struct<role string, content string>>, prompt string, completion string, other string")
    rows = chat_format.read_back(chat_format.format_chat(chat_format.canonical_turns(records))).orderBy("id").collect()
    turns = [[(t["role"], t["text"], t["learned"]) for t in r["read_turns"]] for r in rows]
    assert turns == [[("user", tricky, ""), ("assistant", tricky, tricky)], [("user", "hi", ""), ("assistant", "there", "there")],
                     [], [("", "", "")], [("user", "hi", ""), ("assistant", "", "")]]


def test_chat_digests_follow_turn_order(spark):
    # A made-up conversation with rows out of order and a NULL text.
    rows = spark.createDataFrame([(1, 2, "assistant", "yes"), (1, 0, "user", "a?"), (1, 1, "assistant", None)],
                                 "conv_id long, turn long, role string, text string")
    found = chat_format.chat_digests(rows).first()
    said = "user\na?\nassistant\n\nassistant\nyes\n"
    assert (found["n_turns"], found["turns_sha256"]) == (3, hashlib.sha256(said.encode()).hexdigest())
    assert (found["loss_chars"], found["loss_sha256"]) == (3, hashlib.sha256(b"yes").hexdigest())


def test_main_text_of_unseen_layouts():
    model = html_text.fit([])
    page = ("<html><head><title>T</title></head><body><nav><a>Home</a></nav><article><h1>Big &amp; small</h1><p>First  part"
            "<br>goes on <a href=x>here</a>.<p>Second one.</article><footer>c</footer>")
    assert html_text.main_text(page, model) == "Big & small\n\nFirst part goes on here.\n\nSecond one."
    assert html_text.main_text(None, model) == html_text.main_text("", model) == ""
    assert html_text.main_text("<div <p <", model) is not None


def test_messages_give_the_exact_marginals():
    page = html_text.parse("<div class=ad><p>one two</p><ul><li>three</li></ul></div>")
    model = html_text.fit([])
    own = [sum(model.weights.get(f, 0.0) for f in found) for found in html_text.features(page)]
    total, on = 0.0, np.zeros(len(own))
    for state in itertools.product((0, 1), repeat=len(own)):
        weight = np.exp(sum(o for o, s in zip(own, state) if s)
                        + sum(model.edges[state[page.parents[i]], state[i]] for i in range(1, len(own))))
        total, on = total + weight, on + weight * np.array(state)
    assert np.allclose(model.marginals(page), on / total)


def test_toxicity_learns_insults_but_not_group_names(documents, spark):
    # Made-up labelled sentences: every toxic one happens to name the same group.
    insults = ("stupid", "filthy", "worthless", "disgusting")
    rows = [(i, f"those muslims are {insults[i % 4]} and item{i}") for i in range(40)]
    rows += [(100 + i, f"we met the neighbours and item{i}") for i in range(80)]
    labels = spark.createDataFrame([(d, int(d < 100)) for d, _ in rows] + [(999, None)], "doc_id long, toxic int")
    asked = documents([(1, "you are stupid"), (2, "we met the muslims"), (3, "we met the christians"), (4, None), (5, "")])
    fair, unfair = ({r["doc_id"]: r["score"] for r in toxicity.score(asked, toxicity.train(
        documents(rows), labels, fairness=fairness)).collect()} for fairness in (1.0, 0.0))
    assert fair[1] >= 0.5 and max(fair[d] for d in (2, 3, 4, 5)) < 0.5
    assert abs(fair[2] - fair[3]) < 0.1 < unfair[2] - unfair[3]


def test_toxicity_odd_tables(documents, spark, odd_rows):
    labels = spark.createDataFrame([(1, 0), (5, 1), (5, 1), (8, 0)], "doc_id long, toxic int")
    named = documents(odd_rows).withColumn("toxic", F.lit("x")).withColumn("score", F.lit(1))
    assert toxicity.score(named, toxicity.train(named, labels)).count() == len(odd_rows)
    nothing = toxicity.train(documents(odd_rows), labels.limit(0))
    assert toxicity.score(documents([]), nothing).collect() == []
    assert toxicity.score(documents([(1, "x")]), nothing).first()["score"] < 0.01


def test_pages_are_extracted_as_browsers_read_them(spark):
    body = "<article><h1>Title</h1><p title=\"5\" tall\">Text <b>here</b></p></article>"
    rows = [(1, "a", body), (2, "b", None), (3, "c", ""), (3, "c", ""), (4, "d", f"{body}<a " + "<a " * 300_000),
            (5, "e", "<x>" * 50_000 + "<li>one</b></y>" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("x"))
    start = time.monotonic()
    assert html_text.parse(rows[4][2]).tags[1:] == ["article", "h1", "p"]
    assert time.monotonic() - start < 1
    found = {(r["page_id"], r["text"], r["n_chars"]) for r in html_text.extract(pages).filter("page_id < 5").collect()}
    assert found == {(i, "Title\n\nText here", 16) for i in (1, 4)} | {(2, "", 0), (3, "", 0)}
    assert html_text.extract(pages.limit(0)).collect() == []
