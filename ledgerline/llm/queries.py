"""Each job over the tables in a folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.approximate_search import nearest_found
from ledgerline.llm.lines import repeated_lines
from ledgerline.llm.mixing import mix
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.packing import pack
from ledgerline.llm.quality import judge
from ledgerline.llm.resampling import resample
from ledgerline.llm.secrets import KINDS, find_secrets, labelled_runs, train
from ledgerline.llm.sharding import write_shards
from ledgerline.llm.vector_search import top_k
from ledgerline.plans.workspace import new_run_folder


def tokenizer_file() -> str:
    """The tokenizer for counts and packing, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix(documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into shards of at most 64 MiB of text; return the
    shard in which each was found."""
    return write_shards(documents(spark, folder), f"{new_run_folder(spark, 'shards')}/documents")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vec"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty near neighbours of every twentieth vector, found by hashing."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vec"))
    return nearest_found(vectors, vectors.where("vec_id % 20 = 0"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, by pairs of words."""
    return near_duplicates(documents(spark, folder), width=2)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    pieces = pack(documents(spark, folder), tokenizer_file())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The repeated lines of every document."""
    return repeated_lines(documents(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = documents(spark, folder)
    found = find_secrets(docs, train(labelled_runs(docs)))

    def listed(spans):
        place = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(place, ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    counts = [number(kind).alias(f"n_{kind}") for kind in KINDS]
    digest = F.sha2(listed(base), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Four fifths of the documents, those most like the ones labelled good."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return resample(documents(spark, folder), labels.where("quality = 1 and toxic = 0"))
