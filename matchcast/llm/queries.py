"""Queries that run each operator on its full input table in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm import documents, exact_dedup, quality
from matchcast.llm.documents import DOC_KEY
from matchcast.llm.embedding_dedup import cluster_similar_vectors
from matchcast.llm.groups import lookup
from matchcast.llm.html_text import extract_text
from matchcast.llm.jaccard_join import similar_documents
from matchcast.llm.line_dedup import remove_repeated_lines
from matchcast.llm.mixing import mixing_plan
from matchcast.llm.packing import pack, sequences
from matchcast.llm.substring_dedup import remove_repeated_passages
from matchcast.llm.tokens import token_pieces
from matchcast.llm.url_filter import Rule, classify_pages

URL_RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from every document."""
    return remove_repeated_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a mix 1.5 times the corpus size, with weights 5, 2 and 1."""
    plan = mixing_plan(
        read(spark, data_dir, "documents"),
        weights=(5, 2, 1),
        total_share=1.5,
        max_epochs=2,
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the one retained among its exact duplicates, ignoring whitespace."""
    docs = read(spark, data_dir, "documents")
    digest = F.sha2(exact_dedup.without_white_space(F.col("text")), 256).alias(
        "text_sha256"
    )
    digests = documents.texts(docs).select(*DOC_KEY, digest).distinct()
    groups = exact_dedup.exact_copies(docs, exact_dedup.without_white_space)
    return groups.join(digests, DOC_KEY).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and sampling flag, with those labelled high quality as the target."""
    docs = read(spark, data_dir, "documents")
    target = quality.select_high_quality_texts(docs, read(spark, data_dir, "labels"))
    return quality.resample(docs, quality.fit_log_ratios(docs, target)).drop(
        "text_hash"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rules, falling back to its host's position in the link graph."""
    return classify_pages(read(spark, data_dir, "pages"), URL_RULES)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and cluster at a cosine similarity threshold of 0.9."""
    return cluster_similar_vectors(read(spark, data_dir, "embeddings"), threshold=0.9)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates of earlier long passages from every document."""
    return remove_repeated_passages(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in packed sequences of 2,048 tokens."""
    return packing_layout(read(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    return pack(_checksummed_pieces(docs).drop("ids"))


def laid_out_sequences(docs: DataFrame, layout: DataFrame) -> DataFrame:
    """Build the token id sequences described by the :func:`packing_layout` of these documents.

    Token ids are several times larger than the stored texts, so they are recomputed rather than kept during packing.
    """
    key_cols = ["doc_id", "piece", "ids_crc32"]
    token_ids = (
        _checksummed_pieces(docs)
        .select(F.struct(*key_cols).alias("key"), "ids")
        .dropDuplicates(["key"])
    )
    return sequences(
        lookup(layout.withColumn("key", F.struct(*key_cols)), token_ids, ["key"])
    )


def _checksummed_pieces(docs: DataFrame) -> DataFrame:
    return token_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page."""
    return extract_text(read(spark, data_dir, "pages").select("page_id", "url", "html"))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    groups = similar_documents(
        read(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
