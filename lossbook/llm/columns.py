"""Column expressions shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    translate,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

ROW_STRUCT_COLUMN = "_row"


def sanitized_text(col_name: str = "text") -> Column:
    """Replace nulls in a text column with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col_name), lit("")).alias(col_name)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def pack_row_struct(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack each row into a struct and add ``temp_cols``, avoiding column name collisions."""
    return rows.select(
        struct("*").alias(ROW_STRUCT_COLUMN),
        *[c.alias(name) for name, c in temp_cols.items()],
    )


def unpack_row_struct(rows: DataFrame, **new_cols: Column) -> DataFrame:
    """Reverse :func:`pack_row_struct` and append ``new_cols``, replacing columns of the same name."""
    replaced_names = {name.lower() for name in new_cols}
    retained_names = [
        name
        for name in rows.schema[ROW_STRUCT_COLUMN].dataType.names
        if name.lower() not in replaced_names
    ]
    return rows.select(
        *[col(ROW_STRUCT_COLUMN)[name].alias(name) for name in retained_names],
        *[column.alias(name) for name, column in new_cols.items()],
    )
