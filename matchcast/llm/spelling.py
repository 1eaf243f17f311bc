"""Groups the spellings of a corpus: words one edit apart, each led to a much more frequent form.

The search is that of a permuterm index. A word ``x + c + y``, marked with a terminator and rotated to end in ``c``,
reads ``y + $ + x + c``. Among all sorted rotations, the *range* that begins with ``y + $ + x`` and goes on for one
more character holds exactly the words that have another character in place of ``c``. Its *head*, the rotation that
ends right there, belongs to the word without ``c``. One scan of each range therefore finds every neighbour.
A range has at most one row per letter of the alphabet, however large the corpus, and no pairs are formed.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions import named_exprs
from matchcast.llm.documents import sanitize_text
from matchcast.llm.groups import lookup
from matchcast.runtime import materialize, task_count

# Matches runs of ASCII letters and Latin-1 characters U+00C0 to U+00FF.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

# A word's rotations take space quadratic in its length, so prefixes with more letters than this are hashed.
MAX_SPELT_LETTERS = 48

_ENTRY_SCHEMA = "prefix binary, rank long, is_head boolean, opens_run boolean"


def word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return a ``doc_id`` and ``word`` for every match of ``pattern`` in each row's full text, with A-Z lowercased.

    Null and empty texts produce no rows. Duplicate rows and rows without an id are processed like any other.
    """
    lowered = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(lowered, F.lit(pattern), 0)).alias("word"),
    )


def spelling_variants(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2
) -> DataFrame:
    """Return one row per ``word`` of at least ``min_length`` code points that occurs ``n`` >= ``min_count`` times.

    ``n_near`` counts the other such words that differ by one inserted, deleted or substituted code point. The most
    frequent one, with ties broken by code point order, is the word's ``form`` if its count ``form_n`` is at least
    ``ratio`` times ``n``; otherwise both are null. ``root`` is the canonical form at the end of the ``form`` chain,
    which may be the word itself.

    Null words and other columns are ignored, words may be of any length, and empty input returns no rows.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, or following forms would never end"
        )
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(*named_exprs(n="count(*)"))
    )
    # Rank serves as the word id from here on. The neighbour with the lowest rank is the word's candidate form.
    sorted_counts = counts.filter(F.col("n") >= min_count).orderBy(F.desc("n"), "word")
    words = materialize(
        sorted_counts.withColumn("rank", F.monotonically_increasing_id())
    )

    candidates = lookup(
        materialize(find_neighbours(words)),
        words.toDF("form", "form_n", "best"),
        ["best"],
    )
    meets_ratio = F.col("form_n") >= ratio * F.col("n")
    joined = (
        words.join(candidates, "rank", "left")
        .fillna({"n_near": 0})
        .drop("rank", "best")
    )
    forms = materialize(
        joined.withColumns(
            {name: F.when(meets_ratio, F.col(name)) for name in ("form", "form_n")}
        )
    )
    with_roots = forms.join(
        _resolve_canonical_forms(
            forms.filter("form IS NOT NULL").select("word", "form")
        ),
        "word",
        "left",
    )
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_neighbours(words: DataFrame) -> DataFrame:
    """Return the neighbour count ``n_near`` and lowest neighbour rank ``best`` for each word that has neighbours.

    ``words`` must hold distinct words, each with a ``rank``.
    """
    entries = _rotations(words).repartitionByRange(
        task_count(words.sparkSession), "prefix"
    )
    window_sql = "OVER (PARTITION BY prefix ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    range_stats = entries.withColumn(
        "member", F.expr("if(is_head, NULL, rank)")
    ).selectExpr(
        "*",
        f"count(member) {window_sql} AS members",
        f"count_if(opens_run) {window_sql} AS insertions",
        f"min(if(is_head, rank, NULL)) {window_sql} AS head",
        f"min(member) {window_sql} AS first",
        f"nth_value(member, 2) IGNORE NULLS {window_sql} AS second",
    )
    # Deleting any letter in a run of identical letters gives the same word, so count only the first.
    neighbours = range_stats.selectExpr(
        "rank",
        "if(is_head, insertions, members - 1 + int(opens_run AND head IS NOT NULL)) AS near",
        "if(is_head, first, least(head, if(rank = first, second, first))) AS best",
    )
    return (
        neighbours.filter("near > 0")
        .groupBy("rank")
        .agg(*named_exprs(n_near="sum(near)", best="min(best)"))
    )


def _rotations(words: DataFrame) -> DataFrame:
    """Index each rotation under two prefixes: the full rotation (a head) and the rotation without its last letter."""
    is_long = F.length("word") > MAX_SPELT_LETTERS
    has_long = not words.filter(is_long).isEmpty()
    words = words.select("word", "rank").repartition(
        task_count(words.sparkSession), "rank"
    )
    rotations = (
        words.filter(f"length(word) <= {MAX_SPELT_LETTERS + 1}")
        .selectExpr("*", "explode(sequence(0, length(word))) AS turn")
        .selectExpr("*", "explode(array(0, 1)) AS skipped")
        .filter(f"turn >= skipped AND length(word) - skipped <= {MAX_SPELT_LETTERS}")
    )
    # The terminator is a byte that UTF-8 never uses.
    entries = rotations.selectExpr(
        "concat(binary(substr(word, turn + 1)), X'FF', binary(left(word, turn - skipped))) AS prefix",
        "rank",
        "skipped = 0 AS is_head",
        "skipped = 1 AND (turn = 1 OR substr(word, turn, 1) != substr(word, turn - 1, 1)) AS opens_run",
    )
    return (
        entries.unionByName(
            words.filter(is_long).mapInArrow(_hash_long_word_rotations, _ENTRY_SCHEMA)
        )
        if has_long
        else entries
    )


def _hash_long_word_rotations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield index entries for long words, with a 128-bit digest for the letters on each side of the terminator."""
    for batch in batches:
        for word, rank in zip(batch["word"].to_pylist(), batch["rank"].to_pylist()):
            prefix_hashes, suffix_hashes = (
                _prefix_digests(word),
                _prefix_digests(word[::-1])[::-1],
            )
            for skipped in range(min(2, len(word) - MAX_SPELT_LETTERS)):
                offsets = range(skipped, len(word) + 1)
                yield pa.record_batch(
                    {
                        "prefix": [
                            b"\xfe" + suffix_hashes[i] + prefix_hashes[i - skipped]
                            for i in offsets
                        ],
                        "rank": [rank] * len(offsets),
                        "is_head": [not skipped] * len(offsets),
                        "opens_run": [
                            skipped == 1 and (i == 1 or word[i - 1] != word[i - 2])
                            for i in offsets
                        ],
                    }
                )


def _prefix_digests(word: str) -> list[bytes]:
    hasher = xxhash.xxh3_128()
    digests = [hasher.digest()]
    for letter in word:
        hasher.update(letter.encode())
        digests.append(hasher.digest())
    return digests


def _resolve_canonical_forms(forms: DataFrame) -> DataFrame:
    """Resolve each word's canonical form by pointer jumping. Counts grow geometrically, so chains are short."""
    roots = forms.toDF("word", "root")
    while True:
        joined = materialize(
            lookup(roots, roots.toDF("root", "further"), ["root"], "left")
        )
        if joined.filter("further IS NOT NULL").isEmpty():
            return roots
        roots = joined.selectExpr("word", "coalesce(further, root) AS root")
