"""Tests for exact deduplication against Python and SQL reference implementations."""

import re
from collections import defaultdict

import pytest

from matchcast.llm import exact_dedup, queries, sql
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import index_by_key, documents, random_text

LONG_TEXT = random_text(1, 30_000)
ROWS = [
    *[
        (1, "a b"),
        (2, "ab"),
        (3, "a\tb"),
        (4, "A b"),
        (5, "a\xa0b"),
        (6, "é\x00"),
        (7, "é"),
        (8, " é "),
    ],
    *[
        (10, None),
        (11, ""),
        (12, " \n\v\f\r"),
        (13, "twice"),
        (13, "twice"),
        (None, "a   b"),
    ],
    *[
        (20, LONG_TEXT),
        (21, LONG_TEXT.replace(" ", "\n\n")),
        (22, LONG_TEXT[:-1] + "!"),
        (23, " " * 70_000),
    ],
    *[(100 + i, "common line" + " " * (i % 3)) for i in range(400)],
]


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def expected_groups(rows):
    groups = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[bare(text)].add((-len(text or ""), doc_id))
    return {
        member: (min(group)[1], len(group), member == min(group)[1])
        for group in groups.values()
        for _, member in group
    }


def decisions(df):
    return {
        doc_id: (row.keep_id, row.group_size, row.kept)
        for doc_id, row in index_by_key(df).items()
    }


def test_duplicate_groups_match_reference_on_edge_case_rows(spark):
    assert decisions(
        exact_dedup.exact_copies(documents(spark, ROWS))
    ) == expected_groups(ROWS)


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    rows = list(
        enumerate(["abcdefg", "abcdefg ", "abcdefX", "abc defX", "Xbcdefg", "other"])
    )
    result_df = exact_dedup.exact_copies(
        documents(spark, rows), chunk_bytes=3, modulus=1
    )
    assert decisions(result_df) == expected_groups(rows)


@pytest.mark.parametrize("chunk_bytes", [5, 1 << 20])
def test_chunked_fingerprint_matches_full_text_fingerprint(spark, chunk_bytes):
    rows = [(1, random_text(2, 300)), (2, "é"), (3, None)]
    actual = index_by_key(
        exact_dedup.compute_fingerprints(
            documents(spark, rows), chunk_bytes=chunk_bytes
        )
    )
    for doc_id, text in rows:
        text_bytes = bare(text).encode()
        assert actual[doc_id][-2:] == (
            len(text_bytes),
            int.from_bytes(text_bytes, "little") % exact_dedup.MODULUS,
        )


def test_drop_exact_duplicates_preserves_schema_and_keeps_one_copy(spark):
    docs_df = documents(
        spark, [(1, "a"), (2, "a "), (3, "b"), (3, "b"), (3, "c"), (None, "a")]
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted((row.text, row.doc_id) for row in deduped_df.collect()) == [
        ("a", None),
        ("a ", 2),
        ("b", 3),
        ("c", 3),
    ]


def test_query_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        queries.exact_copies(spark, str(medium_dir)).toArrow(),
        run_sql(medium_dir, sql.EXACT_COPIES),
    )
