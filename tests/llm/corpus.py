"""Synthetic text for the corpus operator tests, and edge cases that every operator must handle."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "row size count node leader label gram word bits shard slot kept n_words copies queries spans component_id "
    "part place block offset point cell row_no payload sha1 matches id term"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word_id = int(vocabulary ** rng.random())
        return "".join(
            "ba ke lo mi nu pé ra so tü vy".split()[int(digit)]
            for digit in str(word_id)
        )

    return " ".join(
        generate_word() + "." * (position % 9 == 8) for position in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "two words\n",
    "É é İ ß \U0001f600 no break line\x00nul\x1fend",
    "x" * 70_000,
    "again " * 3_000,
    generate_text(1, 30_000),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 2
) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, "doc_id BIGINT, text STRING", rows)
    ).coalesce(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
