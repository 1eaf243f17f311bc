"""Tests that document operators return no rows but keep their output columns on empty input."""

import pytest

from matchcast.llm import exact_dedup, jaccard_join, mixing, quality
from tests.llm.corpus import documents


def resample(docs):
    return quality.resample(docs, quality.fit_log_ratios(docs, docs))


@pytest.mark.parametrize(
    "operator, decision",
    [
        (mixing.mixing_plan, "copies"),
        (exact_dedup.exact_copies, "keep_id"),
        (resample, "kept"),
        (jaccard_join.similar_documents, "component_id"),
    ],
)
def test_empty_input_returns_no_rows(spark, operator, decision):
    assert operator(documents(spark, [])).select("doc_id", decision).collect() == []
