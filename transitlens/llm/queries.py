"""Jobs over the corpus tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import (byte_bpe, centroids, html_text, language, lexical_search, packing, pii, rare_features,
                             secrets, simhash, token_counts, toxicity, vector_groups)
from transitlens.session import reusable


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def training_rows() -> Column:
    """True for rows that models may learn from; a quarter, chosen by doc_id, is held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2, F.lit(False))


def _listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_kind(kind: str) -> Column:
    return F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the rules' finds, and all spans."""
    found = pii.find(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *map(_count_kind, pii.KINDS),
                        F.sha2(_listed("rule_spans").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document: counts and digest of the rules' finds, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return secrets.find(docs, secrets.learn(docs)).select(
        "doc_id", *map(_count_kind, secrets.KINDS[:3]),
        F.sha2(_listed("rule_spans").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to see what training texts give away."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in eight clusters; the vectors to start from are drawn by a hash of their ids."""
    draw = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")).cast("binary"), 256)
    return centroids.cluster_vectors(_table(spark, folder, "embeddings"), draw)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of at most 2048, one row per piece."""
    pieces = packing.cut_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    summed = reusable(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
    return packing.pack(summed, ["doc_id", "start", "ids_crc32"])


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's byte-level tokens, and digest of the decoded text."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.encode(docs, ranks, decoded_column="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which documents are longer than 2048 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return token_counts.count_tokens(docs, _tokenizer("word_bpe_49k.json")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > 2048).alias("over_limit"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id of its group of near copies."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    prints = reusable(simhash.add_fingerprints(docs))
    return simhash.group_near_duplicates(prints, ["doc_id"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next one are."""
    return rare_features.compare_with_next(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a network that never saw the held-out rows."""
    docs = _table(spark, folder, "documents")
    network = language.fit(docs.where(training_rows()), F.xxhash64("doc_id"))
    return language.predict(docs.select("doc_id", (~training_rows()).alias("held_out"), "text"), network).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a lexicon that never saw the held-out rows."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    lexicon = toxicity.fit(docs, _table(spark, folder, "labels"), training_rows())
    return toxicity.add_scores(docs.withColumn("held_out", ~training_rows()), lexicon, score_column="score") \
        .drop("text").withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding; one vector of each group is kept.

    Repeated rows of a vec_id are one vector, the smallest; rows without an id have no links.
    """
    vectors = _table(spark, folder, "embeddings").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    linked = vector_groups.link_vectors(vectors.where("vec_id is not null"), "vec_id", "embedding")
    return vectors.select("vec_id").join(linked.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract(pages).withColumn("n_chars", F.length("text").cast("long"))
