"""Small test corpora. All texts are synthetic, including the malformed ones."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from buyerscope.frames import create_local_df

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    " \t\r\x0b\x0c ",
    "one",
    "One  Two",
    "nul\x00inside and\x1cother\x85separators here\xa0too",
    "İstanbul ΟΔΟΣ STRAẞE Kelvin é ́",
    "漢字かな交じり文 😀👩‍👩‍👧 𝔘𝔫𝔦",
    "it's we'LL 'd 12345 ½ ٣ end   \n",
    "a<|endoftext|> b <|endoftext|><|startoftext|><|ENDOFTEXT|>",
    "new\U000323b0letters՘ and \U00011de0digits \U0010ffff",
)

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    *(
        "id",
        "row",
        "doc",
        "salt",
        "run",
        "digest",
        "size",
        "count",
        "hash",
        "lines",
        "rank",
    ),
    *(
        "score",
        "kept",
        "keep_id",
        "component",
        "ids",
        "length",
        "piece",
        "offset",
        "sequence_id",
    ),
    *(
        "host",
        "path",
        "rule",
        "hits",
        "verdict",
        "secrets",
        "language",
        "tokens",
        "payload",
    ),
)


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghilmnoprstu") -> str:
    """Generate a text of random words; texts from different seeds share no shingles."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique placeholders."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"w{seed}x{index}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and all ``COLLIDING_COLUMNS``."""
    return with_colliding_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add placeholder columns whose names collide with the operators' internal columns."""
    extra_columns = (
        f"'other' AS `{name}`" for name in COLLIDING_COLUMNS if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def save_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write the three corpus tables as Parquet, filling omitted trailing columns with null."""
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, ())]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_texts(folder: str) -> dict[int, str | None]:
    """Read the documents table into a ``doc_id``-to-text mapping without using Spark."""
    table = pq.read_table(Path(folder, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_sql(folder: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB against the corpus tables in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.register(name, pq.read_table(Path(folder, f"{name}.parquet")))
    return connection.sql(statement)
