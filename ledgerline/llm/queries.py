"""Ready jobs on the text tables: each takes (spark, data_dir) and returns a DataFrame.

Models are trained on a part of the rows fixed by a checksum of the document
id; the rest, marked ``held_out``, shows how they do on unseen text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (alignment, html_text, language_model, line_dedup, mixing, packing, quality_rules, simhash,
                            similarity_join, spelling, toxicity)
from ledgerline.session import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def held_out(one_in: int) -> Column:
    """True for the rows, about one in ``one_in``, that training never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % one_in == 0


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str):
    """The classifier trained on the labelled rows of ``docs`` that aren't held out."""
    return toxicity.train(docs, read(spark, data_dir, "labels").filter(~held_out(5)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score (0 to 1), predicted (1 from 0.5 on)."""
    docs = read(spark, data_dir, "documents")
    scored = toxicity.score(docs, toxicity_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out(5).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under an n-gram model of the corpus, beside a smoothed word-count baseline."""
    scored = language_model.score(read(spark, data_dir, "documents"), ~held_out(10))
    return scored.withColumn("held_out", held_out(10))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept by the thresholds of its language and source."""
    return quality_rules.judge(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the training mix takes of every document, and when, in the order of first use."""
    mixed = mixing.assign_positions(read(spark, data_dir, "documents"))
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one holds."""
    return line_dedup.drop_repeated_passages(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(read(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near-duplicates."""
    return similarity_join.near_duplicates(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2,048 tokens."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_file())


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual form of every frequent word, in a corpus with planted slips that the forms should undo."""
    return spelling.variants(spelling.word_counts(read(spark, data_dir, "documents"), slip_one_in=97))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of those it leads to by 4 differing bits or fewer."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return alignment.align_tokens(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                  tokenizer_file("piece_bpe_32k.model"))
