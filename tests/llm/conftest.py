import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def build(rows):
        full = [(r + (None,) * (4 - len(r)))[:4] + (len(r[1] or ""),) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Texts that operators must survive: NULL, empty, blank, one word, ties, repeats and a very long one."""
    long_text = " ".join(f"w{i % 977}" for i in range(60_000))
    return [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (5, "same text here"), (6, "same text here"),
            (7, "Ünï   cödé \U0001f600 ok"), (8, long_text), (5, "same text here")]
