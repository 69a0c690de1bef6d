"""The operators applied to the tables ``documents``, ``embeddings`` and ``pages`` of a folder.

Each job takes ``(spark, data_dir)`` and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os
import secrets
from functools import cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.llm import (bpe, embedding_dedup, filter_audit, html_extraction, language_id, licences, manifest, mixing, pseudonyms,
                          quality_classifier, quality_rules, repeats, simhash)

#: Labelled documents are held out from training by this share of their id's checksum.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 5, 0
QUALITY_FOLDS, QUALITY_HELD_OUT = 3, 1

#: One document in so many is changed to test the manifest.
DRILL_SHARE = 5

VOCABULARY = "word_bpe_49k.json"
#: Names the environment variable that holds the secret for pseudonyms, and what stands in for it on a single machine.
PSEUDONYM_KEY_VARIABLE, PSEUDONYM_KEY = "PAYWATCH_PSEUDONYM_KEY", "local development key"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(doc_id: Column, folds: int, fold: int) -> Column:
    return F.crc32(doc_id.cast("string")) % folds == fold


def language_models(spark: SparkSession, data_dir: str) -> language_id.LanguageModels:
    """Models of the languages in ``documents``, learnt from the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    return language_id.fit_language_models(documents.where(~_held_out(F.col("doc_id"), LANGUAGE_FOLDS, LANGUAGE_HELD_OUT)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with a probability and whether the text is accepted as being in it."""
    found = language_id.identify_languages(read_table(spark, data_dir, "documents"), language_models(spark, data_dir))
    return found.select(F.col("id").alias("doc_id"), _held_out(F.col("id"), LANGUAGE_FOLDS, LANGUAGE_HELD_OUT).alias("held_out"),
                        F.col("lang").alias("lang_pred"), "score", "accepted")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embedding vectors, within each label."""
    groups = embedding_dedup.similar_vectors(read_table(spark, data_dir, "embeddings"), min_cosine=0.93)
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of the ids and of the text they decode to."""
    tokenizer = bpe.Tokenizer(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    tokens = bpe.tokenise(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("token_ids")), 256).alias("decoded_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.simhash_groups(read_table(spark, data_dir, "documents"), words=3, max_bits=2)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality traits of every document and whether the weighed rules keep it."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licences.scan_licences(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    held_out = _held_out(F.col("id"), QUALITY_FOLDS, QUALITY_HELD_OUT)
    scores = quality_classifier.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scores.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


@cache
def _passing_key() -> str:
    return secrets.token_hex(32)


def pseudonym_key() -> str:
    """The secret that pseudonyms depend on.

    Where a cluster is given none, one is drawn that lasts as long as this
    process and is written nowhere: the tables of one run stay linked, those
    of different runs do not, and nobody can undo the pseudonyms.
    """
    key = os.environ.get(PSEUDONYM_KEY_VARIABLE)
    if not key and not SparkSession.active().sparkContext.master.startswith("local"):
        return _passing_key()
    return key or PSEUDONYM_KEY


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(read_table(spark, data_dir, "documents").select("doc_id", "text"), pseudonym_key())


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "copies")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof that every document belongs to the dataset, as a digest, and whether it holds after a drill.

    In the drill, documents whose id's checksum is divisible by
    :data:`DRILL_SHARE` lose their capitals A to Z before they are checked.
    """
    doc_id, text = F.col("doc_id"), F.col("text")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(F.crc32(doc_id.cast("string")) % DRILL_SHARE == 0, F.translate(text, ascii_uppercase, ascii_lowercase)).otherwise(text)
    leaves = read_table(spark, data_dir, "documents").select(
        doc_id.alias("id"), "source", manifest.leaf_digest(*fields, text).alias("leaf"), manifest.leaf_digest(*fields, changed).alias("claimed"))
    return manifest.prove_rows(leaves).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat a passage of an earlier one, with a digest of the words that stay."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"), length=13)
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each text filter removes in every order of the filters, for each language."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
