"""Column expressions for parsing CSV. Quotes are escaped by doubling; backslashes are literal.

Exports are parsed here because Spark's built-in reader cannot apply a separate header per file or
report malformed records, and it alters line endings inside quoted fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    concat,
    element_at,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from lossbook.functions.text import MISSING_MARKERS, null_if_missing
from lossbook.schemas import EXPORT_COLUMNS

UNCLOSED_QUOTE = "unclosed_quote"
EXTRA_FIELDS = "extra_fields"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)


def split_records(content: Column) -> Column:
    """Split file content into an array of records, skipping empty lines."""
    return array_remove(regexp_extract_all(content, lit(_RECORD_PATTERN), 1), "")


def ends_inside_quotes(record: Column) -> Column:
    """Return whether the last field has an unclosed quote."""
    return record.rlike(rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z')


def parse_header(header: Column) -> Column:
    """Parse a header record into an array of column names."""
    return transform(_split_fields(header), _unquote)


def header_layout(column_names: Column) -> dict[str, Column]:
    """Return the export columns' 1-based positions (``places``, 0 if missing) and header ``width``."""
    positions = [
        array_position(column_names, name).cast("int") for name in EXPORT_COLUMNS
    ]
    return {"places": array(*positions), "width": size(column_names)}


def parse_export_records(
    records: DataFrame,
    passthrough_columns: Sequence[Column | str],
    missing_markers: tuple[str, ...] = MISSING_MARKERS,
) -> DataFrame:
    """Parse each ``record`` using its header layout.

    Returns ``passthrough_columns``, ``problem`` and the export columns. A record with an unclosed
    quote or more fields than its header has ``problem`` set and null export columns.
    """
    has_unclosed_quote = element_at("fields", -1).rlike(
        rf'\A"{_QUOTED_CONTENT_PATTERN}\z'
    )
    problem = when(has_unclosed_quote, UNCLOSED_QUOTE).when(
        size("fields") > col("width"), EXTRA_FIELDS
    )
    ordered_fields = transform("places", lambda pos: _unquote(get("fields", pos - 1)))
    values = transform(
        ordered_fields, lambda value: null_if_missing(value, missing_markers)
    )
    return (
        records.withColumn("fields", _split_fields(col("record")))
        .withColumn("problem", problem)
        .withColumn("values", when(col("problem").isNull(), values))
        .select(
            *passthrough_columns,
            "problem",
            *[
                get("values", index).alias(name)
                for index, name in enumerate(EXPORT_COLUMNS)
            ],
        )
    )


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
    unescaped = replace(unquoted, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
