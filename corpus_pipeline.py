"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before kept, and its result is written and
read again, so a lost executor never sets the run back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwise.llm.language import UNKNOWN, held_out, languages, learn_languages
from stationwise.llm.mixing import WEIGHTS, mix_sources, source_tree
from stationwise.llm.near_documents import near_documents
from stationwise.llm.repeated_text import remove_repeats
from stationwise.llm.shared import stored
from stationwise.llm.swap_packing import pack_documents
from stationwise.llm.tokens import tokenizer_path

LEAST_SCORE, LEAST_CHARS = 0.2, 20
SHARE = 1.0  # as many tokens as the documents have


def known_language(_spark: SparkSession, docs: DataFrame, _tables_dir: str) -> DataFrame:
    """Drop texts without letters and longer ones that fit none of the languages."""
    model = learn_languages(docs.where(~held_out()))
    judged = languages(docs, model, docs.columns)
    strange = (F.col("score") < LEAST_SCORE) & (F.length("text") >= LEAST_CHARS)
    return judged.where((F.col("lang_pred") != UNKNOWN) & ~strange).select(docs.columns)


def one_of_each(_spark: SparkSession, docs: DataFrame, _tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    dropped = near_documents(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def new_passages(_spark: SparkSession, docs: DataFrame, _tables_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; drop texts of which nothing is left."""
    cut = remove_repeats(docs)
    # A cut may part a character's bytes; such remains are dropped.
    rest = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    text = F.when(F.size("removed") > 0, rest).otherwise(F.col("text"))
    return (cut.withColumn("text", text).where((F.size("removed") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def weighted_mixture(_spark: SparkSession, docs: DataFrame, _tables_dir: str) -> DataFrame:
    """Draw documents so that domains, languages and sources get their shares of tokens.

    Sources that are short of tokens give some documents again, as repeated rows.
    """
    return mix_sources(docs, source_tree(), WEIGHTS, share=SHARE).select(docs.columns)


def packed_sequences(_spark: SparkSession, docs: DataFrame, _tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", new_passages),
    ("mixture", weighted_mixture),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
