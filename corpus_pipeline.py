"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; it works on
all that the stage before it kept. Stages are written as Parquet under the
shared checkpoint folder, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.llm import bpe, jobs, language_id, mixing, pseudonyms, simhash
from paywatch.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are in none of the learned languages, or in no language at all."""
    return language_id.keep_known_languages(docs, jobs.language_models(spark, data_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, words=3, max_bits=2)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(docs, jobs.pseudonym_key())


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and sample documents until every source gives its share of words."""
    return mixing.repeat_documents(docs, weights=(5, 2, 1), share=1.5, most=2.0)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text, and a digest of the text that they decode to."""
    tokenizer = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    return bpe.tokenise(docs, tokenizer).withColumns({
        "n_tokens": F.size("token_ids"), "decoded_sha256": F.sha2(tokenizer.decode(F.col("token_ids")), 256)})


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("personal_data", hide_personal_data),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``data_dir``."""
    docs = jobs.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
