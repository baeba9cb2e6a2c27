"""From raw documents to an encoded training mix, in five stages that each work on what the one before kept.

Quality rules reject documents, the n-gram join leaves one of each group of near copies, secrets are
hidden, sources are mixed to their target weights, and what remains is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starling.llm import decision_list, mixing, ngram_join, secret_scan, sentencepiece_codec
from starling.llm.tables import kept, read


def reject_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, learned from those with a label."""
    return decision_list.keep_good(docs, read(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose 5-word n-grams overlap by 0.8 or more."""
    return ngram_join.keep_one_of_each(docs, width=5, percent=80)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secret_scan.hide_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources reach their target shares; some come more than once, others not at all."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of each drawn document with the source bytes they cover."""
    return sentencepiece_codec.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", reject_poor_texts),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each result written before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = kept(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
