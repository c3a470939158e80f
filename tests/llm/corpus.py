"""Helpers for building small test corpora. All texts and credentials are synthetic."""

import random

from pyspark.sql import DataFrame

from reviewlytics.llm.documents import TABLES
from tests.support import table, write_parquet

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "12 345 ²½",
    "\x00 nul \x00",
    "İstanbul ΟΔΟΣ Straße J̌ é   \x1c\x85 end",
    "漢字かな交じり文" * 40,
    "🙂" * 90,
    "ha " * 400,
    "x" * 3000,
]


def random_text(
    num_words: int, seed: int = 0, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate a text of random words that is unlikely to contain accidental repeats."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def documents(spark, texts, doc_ids=None) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its id if no ids are given."""
    records = zip(range(len(texts)) if doc_ids is None else doc_ids, texts, strict=True)
    return table(spark, "doc_id long, text string", records)


def column(df: DataFrame, col_name: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", col_name).collect(), key=lambda r: r[0])
    ]


def write_corpus(output_dir, **records_by_table) -> str:
    """Write all corpus tables as Parquet; tables that are not provided are written empty."""
    for name, schema in TABLES.items():
        write_parquet(
            output_dir / f"{name}.parquet", schema, records_by_table.get(name, [])
        )
    return str(output_dir)


def write_texts(output_dir, texts, **other_tables) -> str:
    """Write a corpus with one document per text, using the text's index as its ``doc_id``."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    return write_corpus(output_dir, documents=records, **other_tables)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
