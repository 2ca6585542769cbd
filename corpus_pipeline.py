"""From raw documents to token ids: five stages, each written and read again before the next.

Toxic documents go, then all but the first of each group of near duplicates,
then the passages that an earlier document already has.  What is left is mixed to
the wanted weights and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reglens.llm import byte_pair_encoding, huffman_ids, repeated_passages, simhash_groups, source_mixing, toxicity
from reglens.llm.lineage import materialise
from reglens.llm.queries import WEIGHTS, vocabulary, with_domain
from reglens.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model, trained on the labelled ones, does not call toxic."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score_documents(docs, model).where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by at most 3 bits."""
    return simhash_groups.one_of_each_group(docs, shingle=3, distance=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 20 words or more that occur earlier; also those left empty stay."""
    left = repeated_passages.remove_repeats(docs, window=20)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Nine tenths of the tokens, taken so that domains, languages and sources come near their weights."""
    counted = materialise(huffman_ids.count_tokens(with_domain(docs), vocabulary()))
    mixed = source_mixing.mix(counted, ["domain", "lang", "source"], WEIGHTS, share=0.9, tokens="n_tokens")
    return mixed.where("copies > 0").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document (little-endian unsigned 32-bit integers), with the text decoded from them."""
    rows = byte_pair_encoding.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary())
    counted = rows.withColumns({"n_tokens": (F.octet_length("ids") / 4).cast("long"), "token_ids": F.col("ids")})
    # Stored in between, so that a task never needs two workers with a vocabulary each.
    return byte_pair_encoding.decode(materialise(counted), vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the encoded corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stored = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs
