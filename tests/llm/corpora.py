"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketyard.llm.corpus import read_corpus

_SYLLABLES = (
    "an be ci do é fu ga he in jo ka lü me no ñe or pa qui re st th un ve".split()
)
# Column names that the operators use internally, for testing name collisions.
COLLIDING_COLUMN_NAMES = [
    "row",
    "doc_rank",
    "text_hash",
    "text_id",
    "body",
    "spans",
    "kept",
    "n_words",
    "path",
    "count",
    "a.b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate seeded random text with 12 words per line."""
    words = generate_words(seed, num_words)
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (6, generate_text(6)),
    (6, generate_text(7)),
    (None, generate_text(6)),
    (None, generate_text(8)),
    (None, None),
    (
        -7,
        "İstanbul ΟΔΟΣ  é 𝒳😀  漢字\u3000 it's <|endoftext|>  x\x1c \x00 y\r\n\r\n" * 9,
    ),
    (2**62, generate_text(9, 60_000)),
    (10, "x" * 50_000),
    (11, "again " * 400),
    (12, "again " * 300),
]


def documents(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Build a DataFrame from `(doc_id, text, lang, source)` tuples. `lang` and `source` default to null if omitted."""
    columns = ["doc_id", "text", "lang", "source"]
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in columns[1:]),
            ("n_chars", pa.int64()),
        ]
    )
    records = [
        dict(zip(columns, row), n_chars=None if row[1] is None else len(row[1]))
        for row in rows
    ]
    table = pa.Table.from_pylist(records, schema)
    for name in COLLIDING_COLUMN_NAMES if clashing else []:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def load_sample_rows(spark: SparkSession, data_dir: str) -> list[tuple]:
    return [
        tuple(row)
        for row in read_corpus(spark, data_dir).select("doc_id", "text").collect()
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
