"""Helpers and small corpora for the tests. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from lossbook.sources.tables import table_path
from tests.support import Rows, create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "It's 2024, isn't it?! We'LL see...",
    "Caf\u00e9 cafe\u0301 \u0301alone STRASSE \u1e9e \u0130stanbul \u039f\u0394\u039f\u03a3",
    "no\u00a0break\u2028line\u3000wide\x85next\x1cfile\x00null",
    "\U0001f600\U0001f44d\U0001f3fd \u4e2d\u6587 \u0663\u0664 \u00bd",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|>",
    "a" * 30_000,
    "long text " * 40_000,
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Sample random words from a 3,000-word vocabulary."""
    return [f"w{rng.randrange(3_000)}" for _ in range(num_words)]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add extra columns, including a map and names that collide with operators' internal ones."""
    extra_cols = [
        lit("mine").alias(name) for name in (*names, "_row", "_salt", "count", "a.b")
    ]
    return df.select("*", *extra_cols, create_map(lit("k"), lit(1)).alias("tags"))


def read_table_rows(data_dir: str, table_name: str) -> Rows:
    """Read all rows of a table in the data directory."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_corpus_sql(data_dir: str, sql: str) -> Rows:
    """Run DuckDB SQL against the corpus tables in the data directory."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
