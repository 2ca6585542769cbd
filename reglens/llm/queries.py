"""Corpus queries over landed tables; each takes the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reglens.llm import (byte_pair_encoding, count_filter, host_rules, huffman_ids, lexical_search, multi_index_search,
                         repeated_passages, simhash_groups, source_mixing, toxicity)
from reglens.llm.lineage import materialise
from reglens.session import new_run_dir

#: The domain of each source; any other belongs to the open web.
DOMAINS = {"reference": [f"src{k}" for k in range(1, 8)], "forums": [f"src{k}" for k in range(8, 14)],
           "books": [f"src{k}" for k in range(14, 20)]}
#: Weights among siblings in the tree of domains, languages and sources.
WEIGHTS = {("web",): 3.0, ("reference",): 3.0, ("books",): 2.0, ("forums",): 1.0,
           ("web", "en"): 2.0, ("reference", "en"): 2.0, ("books", "en"): 2.0, ("forums", "en"): 2.0}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def judge_documents_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict of each document, its source counting as its host."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return host_rules.apply_host_rules(docs).select(
        "doc_id", *host_rules.MEASURES, "base_failed", "kept", "source", "host_docs", "host_rate")


def encode_and_decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ids = byte_pair_encoding.encode(docs, vocabulary())
    counted = ids.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"))
    decoded = byte_pair_encoding.decode(counted, vocabulary())
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def group_near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document: shingles of 3 words, at most 3 bits apart."""
    return simhash_groups.group_near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=3)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of each document and a digest of the words left without passages of 20 words that occur earlier.

    For the digest the words are joined by single spaces.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return repeated_passages.remove_repeats(docs, window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def store_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of each document's token ids, read back from the Huffman-coded files they went to."""
    docs = _table(spark, folder, "documents")
    stored = new_run_dir(spark, "token-ids")
    huffman_ids.write_ids(huffman_ids.tokenize(docs, vocabulary(), end_id=2), stored)
    return huffman_ids.read_ids(spark, stored).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a machine trained on the labelled ones that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, folder, "labels"))
    return toxicity.score_documents(docs, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return multi_index_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def with_domain(docs: DataFrame) -> DataFrame:
    """Documents with the domain of their source."""
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(sources), name).otherwise(domain)
    return docs.withColumn("domain", domain)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a corpus of the same size with the wanted weights, twice at most."""
    # A text's hash is enough to draw by.
    docs = with_domain(_table(spark, folder, "documents")).withColumn("drawn_by", F.xxhash64("text").cast("string"))
    counted = materialise(huffman_ids.count_tokens(docs, vocabulary(), keep=False))
    return source_mixing.mix(
        counted, ["domain", "lang", "source"], WEIGHTS, share=1.0, epochs=2, text="drawn_by", tokens="n_tokens").select(
        "doc_id", "domain", "lang", "source", "copies")


def search_documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that score highest for the terms of each benchmark item."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)


def score_documents_by_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document, by n-gram counts of those that are not held out (one in seven)."""
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    docs = _table(spark, folder, "documents").select("doc_id", "text", (part != 2).alias("learned"))
    blocks = count_filter.pack(docs, train="learned")
    model = count_filter.fit(blocks)
    return count_filter.score(blocks, model).select(
        "doc_id", (part == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
