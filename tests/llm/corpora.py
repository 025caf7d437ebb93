"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
import string
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\x0b\x0c\r",
    "one",
    "ONE two",
    "É é",
    "a\u00a0b c\u2028d",
    "\x00",
    "😀 😀 😀 😀",
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(spark, texts, ids=None, lang="en", source="web"):
    """Create a documents DataFrame coalesced to three partitions. ``lang`` and ``source`` take a list or a scalar."""
    labels = [
        value if isinstance(value, list) else [value] * len(texts)
        for value in (lang, source)
    ]
    table = pa.table(
        [range(len(texts)) if ids is None else ids, texts, *labels],
        schema=DOCUMENT_SCHEMA,
    )
    return spark.createDataFrame(table).coalesce(3)


def random_text(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def read_sample_table(source_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def run_statement(statement: str, source_dir: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{source_dir}/documents.parquet'"
    )
    return pa.table(connection.sql(statement))
