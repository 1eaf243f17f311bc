"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its output is checkpointed
as Parquet on shared storage and read back, so losing an executor recomputes at most part of one stage.
See :mod:`matchcast.llm.documents` for edge-case handling. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchcast.llm import exact_dedup, jaccard_join, mixing, quality, queries
from matchcast.runtime import resolve_output_dir
from matchcast.sources import files, sinks


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and blank texts and, if any documents are labelled high quality, texts that do not resemble them."""
    return quality.drop_low_quality(
        docs,
        quality.select_high_quality_texts(docs, queries.read(spark, sf_dir, "labels")),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to weights 5, 2 and 1, assigned in turn. Rows with a null id are dropped."""
    return mixing.mixed(
        docs, mixing.mixing_plan(docs, weights=(5, 2, 1), total_share=1.5, max_epochs=2)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of 2,048 tokens."""
    return queries.packing_layout(docs)


STAGES = [
    ("quality", keep_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing layout: each chunk's sequence and position.

    Stage outputs and the tokenized ``sequences`` are written under ``output_dir``, which defaults to a new
    directory. A rerun with the same directory assumes the input is unchanged and skips completed stages.
    """
    output_root = resolve_output_dir(spark, "corpus", output_dir)
    results = [queries.read(spark, sf_dir, "documents")]
    for name, stage in STAGES:
        results.append(
            _materialize(
                spark,
                f"{output_root}/{name}",
                partial(stage, spark, results[-1], sf_dir),
            )
        )
    *_, mixed_docs, layout = results
    _materialize(
        spark,
        f"{output_root}/sequences",
        partial(queries.laid_out_sequences, mixed_docs, layout),
    )
    return layout


def _materialize(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    if not files.exists(spark, f"{path}/_SUCCESS"):
        sinks.publish(spark, path, compute().write.parquet)
    return spark.read.parquet(path)
