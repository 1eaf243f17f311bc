"""Field parsing for CSV lines whose schema is only known from the file header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchcast.functions import as_column

# Possessive quantifiers prevent backtracking, keeping the match linear in the line length.
CSV_FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: Column | str) -> Column:
    """Split a CSV line on unquoted commas and unquote each field, preserving whitespace."""
    line = as_column(line)
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
