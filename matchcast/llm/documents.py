"""Document keys and helpers for filtering and annotating document rows.

All operators read the ``doc_id`` and ``text`` columns and handle edge cases the same way:

- Null text is treated as an empty string. Texts are never truncated.
- A document is a distinct (id, text) pair, identified by ``DOC_KEY``. Duplicate rows count as one document.
- Rows with a null id have no key and are not evaluated. Filters and rewrites pass them through unchanged.
- Empty input produces empty output.
- Other columns may have any name. Operators that return input rows overwrite only the columns they add.

Filters and annotations are computed on narrow tables. Text is shuffled only for rows that may be affected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.operators.skew import SizedGroups
from matchcast.runtime import materialize

DOC_KEY = ["doc_id", "text_hash"]

# Maximum size of the broadcast id bitmap, in 64-bit words.
FILTER_WORDS = 1 << 20


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the document key, sanitized text and any extra columns from rows with a non-null id."""
    return docs.select(*_key(), sanitize_text().alias("text"), *extra_columns).filter(
        "doc_id IS NOT NULL"
    )


def join_texts(docs: DataFrame, doc_annotations: DataFrame) -> DataFrame:
    """Join document text onto ``doc_annotations``, which must be materialized and have one row per key."""
    return (
        split_by_ids(texts(docs), doc_annotations)[0]
        .dropDuplicates(DOC_KEY)
        .join(doc_annotations, DOC_KEY)
    )


def join_annotations(docs: DataFrame, doc_annotations: DataFrame) -> DataFrame:
    """Left join ``doc_annotations`` onto ``docs``, with the original columns nested in the ``row`` struct."""
    candidates, unmatched = split_by_ids(wrap_rows(docs), doc_annotations)
    return candidates.join(doc_annotations, DOC_KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def without(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and anti join against the materialized ``excluded_keys``, preserving all columns."""
    rows = wrap_rows(docs)
    duplicate_ids = rows.groupBy("doc_id").count().filter("count > 1")
    candidates, unmatched = split_by_ids(
        rows, excluded_keys.select("doc_id").union(duplicate_ids.select("doc_id"))
    )
    return (
        candidates.dropDuplicates(DOC_KEY)
        .join(excluded_keys, DOC_KEY, "left_anti")
        .unionByName(unmatched)
        .select("row.*")
    )


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*_key(), F.struct("*").alias("row"))


def unwrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct back into top-level columns, adding or replacing the given ``columns``."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def split_by_ids(
    rows: DataFrame, ids: DataFrame, column: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose ``column`` may occur in ``ids`` and the rest.

    Membership is tested with a hashed bitmap of bounded size. It saturates beyond tens of millions of ids and
    yields more false positives, which slows the downstream join but never changes its result.
    """
    word_index = F.expr(
        f"pmod(xxhash64(shiftright({column}, 6)), {FILTER_WORDS}) AS _word"
    )
    with_bitmap = rows.select("*", word_index).join(
        F.broadcast(_build_bitmap(ids, word_index, column)), "_word", "left"
    )
    is_set = F.expr(f"coalesce(_bits & {_id_bit(column)}, 0) != 0")
    return with_bitmap.filter(is_set).select(*rows.columns), with_bitmap.filter(
        ~is_set
    ).select(*rows.columns)


def filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` occurs in ``ids``, with no false positives.

    The ids are packed into a bitmap of 64-bit words, which is broadcast if it fits in ``FILTER_WORDS`` (enough for
    67 million consecutive ids). Otherwise, rows are prefiltered with the hashed bitmap and then shuffled.
    """
    word_index = F.expr("shiftright(doc_id, 6) AS _word")
    bitmap = materialize(_build_bitmap(ids, word_index))
    if bitmap.count() <= FILTER_WORDS:
        with_bitmap = rows.select("*", word_index).join(F.broadcast(bitmap), "_word")
    else:
        with_bitmap = SizedGroups.measure(
            split_by_ids(rows, ids)[0].select("*", word_index), ["_word"]
        ).lookup(bitmap)
    return with_bitmap.filter(f"_bits & {_id_bit()} != 0").select(*rows.columns)


def _build_bitmap(
    ids: DataFrame, word_index: Column, column: str = "doc_id"
) -> DataFrame:
    return ids.groupBy(word_index).agg(F.expr(f"bit_or({_id_bit(column)}) AS _bits"))


def _id_bit(column: str = "doc_id") -> str:
    return f"shiftleft(1L, int({column} & 63))"


def _key() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(sanitize_text()).alias("text_hash"),
    ]
