"""Small synthetic corpora for testing the text operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparing import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, label int"

BLANK_TEXTS = [None, "", " \t\n\r\x0b\x0c"]

# Names of the operators' temporary columns, plus one name that needs quoting.
CONFLICTING_COLUMNS = """
    row key doc version node bucket label features margin prediction shared unique range start count
    stratum step draw part listed anchor more left origin _carried0 a.b`c
""".split()


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(f"own {name}").alias(name)
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
        ),
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    chance: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return [
        "".join(chance.choices(alphabet, k=chance.randint(2, 8))) for _ in range(count)
    ]


def prose(chance: random.Random, lines: int = 4) -> str:
    """Generate sentences of random words, one per line."""
    sentences = (
        " ".join(generate_words(chance, chance.randint(6, 25))) for _ in range(lines)
    )
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(chance: random.Random, lines: int = 4) -> str:
    """Generate low-quality lines of random words separated by symbols."""
    separator = chance.choice([" | ", "### ", "$$$ "])
    return "\n".join(
        separator.join(generate_words(chance, chance.randint(6, 25)))
        for _ in range(lines)
    )


def assert_matches_sql(result: DataFrame, sql: str, snapshot: str) -> None:
    """Assert that `result` matches `sql` run on the snapshot, for the columns `sql` returns."""
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "conversations"):
            conn.read_parquet(str(Path(snapshot, f"{name}.parquet"))).create_view(name)
        expected = conn.sql(sql).to_arrow_table()
    assert_same_rows(result.select(*expected.column_names), expected)
