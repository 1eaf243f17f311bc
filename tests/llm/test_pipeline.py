"""End-to-end pipeline tests. The low-quality documents and duplicates are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matchcast.llm import tokens
from matchcast.runtime import create_small_df
from tests.llm.corpus import documents, random_text
from tests.llm.test_packing import assert_contiguous_packing, load, whole
from tests.tables import to_pandas


def write_corpus(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (
            doc_id,
            random_text(doc_id, 100 if doc_id else 5000),
            ["a", "b", None][doc_id % 3],
        )
        for doc_id in range(60)
    ]
    low_quality = [(100 + i, "BUY!!! NOW!!! " * (300 + i), "a") for i in range(5)] + [
        (110, None),
        (111, " "),
    ]
    exact_dup = (200, clean[1][1].replace(" ", "  "), "a")
    near_dup = (201, clean[2][1] + " more", "a")
    labels = [(doc_id, 1) for doc_id in range(0, 60, 2)] + [
        (100, 0),
        (None, 1),
        (3, None),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*clean, clean[5], *low_quality, exact_dup, near_dup, (None, "no id")],
        labels,
    )

    packed = to_pandas(corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")))
    tables = {
        name: pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(
        table.column_names == documents(spark, []).columns for table in tables.values()
    )
    ids = {name: Counter(table["doc_id"].to_pylist()) for name, table in tables.items()}
    assert ids["quality"] == Counter([*range(60), 200, 201, None])
    assert ids["exact_dedup"] == ids["quality"] - Counter([1])
    assert ids["near_dedup"] == ids["exact_dedup"] - Counter([201])
    assert (
        set(ids["mixing"]) <= set(ids["near_dedup"]) - {None}
        and max(ids["mixing"].values()) == 2
    )
    assert Counter(packed.doc_id[packed.piece == 0]) == ids["mixing"]

    assert_contiguous_packing(packed, tokens.SEQUENCE_TOKENS)
    encoded = np.array(
        [*whole(load(tokens.DEFAULT_TOKENIZER), clean[0][1]), 0], tokens.ID_TYPE
    )
    for piece in packed[packed.doc_id == 0].itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            encoded[piece.start : piece.start + piece.length]
        )

    sequences = {
        row["sequence_id"]: row["ids"]
        for row in pq.read_table(tmp_path / "out" / "sequences").to_pylist()
    }
    assert (
        sum(map(len, sequences.values()))
        == tokens.ID_TYPE.itemsize * packed.length.sum()
    )
    for piece in packed.itertuples():
        ids = np.frombuffer(sequences[piece.sequence_id], tokens.ID_TYPE)
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.offset : piece.offset + piece.length]
        )


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(spark, tmp_path, [(1, "one"), (None, None)], [])
    output_dir = tmp_path / "out"
    calls = []

    def flaky_stage(spark, docs, sf_dir):
        calls.append(docs)
        return (
            docs.withColumn("text", F.raise_error("stopped on purpose").cast("string"))
            if len(calls) == 2
            else docs
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("a", flaky_stage), ("b", flaky_stage), corpus_pipeline.STAGES[-1]],
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    assert (
        corpus_pipeline.run(spark, data_dir, str(output_dir)).count() == 2
        and len(calls) == 3
    )
    assert [
        set(ids)
        for ids in pq.read_table(output_dir / "sequences")["doc_ids"].to_pylist()
    ] == [{1, None}]


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
