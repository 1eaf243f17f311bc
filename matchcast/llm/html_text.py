"""Extract all visible text from web pages, preserving layout. Pages are independent, so no shuffle is needed."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.html_layout import COLUMN_WIDTH, NESTED_BOXES, render_text
from matchcast.llm.html_tree import parse


def extract_text(
    pages: DataFrame, column_width: int = COLUMN_WIDTH, nested_boxes: int = NESTED_BOXES
) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column containing each page's visible text.

    Blocks go on separate lines, with blank lines around paragraphs, headings, lists and tables. List items get
    a marker and an indent, table cells are aligned in columns, and preformatted text keeps its whitespace.
    Head content, scripts, closed dialogs and details, and anything hidden by an attribute or the page's own
    styles are omitted (see :mod:`.html_style`). External style sheets are not fetched. Malformed markup is
    repaired as it would be in a browser.

    Pages may be of any length and depth. Two limits bound the padding without affecting content or visibility:
    a cell wider than ``column_width`` shifts its neighbours instead of widening its column further, and list
    items, block quotes and tables nested more than ``nested_boxes`` levels deep are rendered as plain blocks.

    Null HTML returns null, and HTML with no visible text returns an empty string. Rows are processed
    independently and are not deduplicated. Other columns are preserved, but an existing ``text`` column is
    overwritten. Empty input returns no rows.
    """

    def render_batch(html_batch: pa.Array) -> pa.Array:
        trees = (
            parse(source.as_py()) if source.is_valid else None for source in html_batch
        )
        return pa.array(
            (tree and render_text(tree, column_width, nested_boxes) for tree in trees),
            pa.string(),
        )

    html = F.make_valid_utf8(F.col("html").cast("string"))
    return pages.withColumn("text", F.arrow_udf(render_batch, "string")(html)).drop(
        "html"
    )
