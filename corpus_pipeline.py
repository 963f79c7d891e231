"""Prepares a corpus for training: filters, deduplicates, redacts and packs its documents.

``run(spark, folder)`` reads ``documents`` and ``labels`` from a folder and applies the
stages in order.  Each stage's result is written as Parquet below ``spark.checkpoint.dir``
and read again, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import language, packing, pii, simhash, toxicity
from transitlens.llm.names import unused
from transitlens.llm.queries import training_rows
from transitlens.session import reusable, shared_dir

TOXIC = 0.3
# below this mean probability no language is recognised; four languages alike would have 0.25
LEAST_LANGUAGE = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents with a toxicity below ``TOXIC``, learned from the labels table."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    lexicon = toxicity.fit(docs, labels, training_rows())
    score, = unused(docs, "toxicity")
    return toxicity.add_scores(docs, lexicon, score_column=score).where(F.col(score) < TOXIC).drop(score)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that are in a language: with letters, and recognised as one of those labelled."""
    network = language.fit(docs.where(training_rows()), F.xxhash64("doc_id"))
    label, score = unused(docs, "language", "language_score")
    return language.predict(docs, network, label_column=label, score_column=score) \
        .where((F.col(label) != language.UNKNOWN) & (F.col(score) >= LEAST_LANGUAGE)).drop(label, score)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in every text by its kind, such as <email>."""
    rules, spans = unused(docs, "rule_spans", "spans")
    found = pii.find(docs, rule_column=rules, span_column=spans)
    return found.withColumn("text", F.when(F.size(spans) > 0, pii.redact(F.col("text"), F.col(spans)))
                            .otherwise(F.col("text"))) \
        .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every piece of every document and its place in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.cut_documents(docs, tokenizer)
    return packing.pack(reusable(pieces), ["doc_id", "start", "doc_tokens"])


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_languages),
    ("near_duplicates", keep_one_copy),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the whole documents table; the stages' files stay for the caller."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
