"""Column expressions and helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.sources.extract import get_table_path

WHITESPACE_CHARS = r"\x20\x09-\x0D"
MAX_RANK = 2**63 - 1
DOC_KEY_COLUMNS = ["doc_rank", "text_hash"]


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the input directory, inferring the schema from its files."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def doc_rank() -> Column:
    """Return a sort key that orders documents by `doc_id`. Null IDs tie for last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK)).alias("doc_rank")


def identity() -> list[Column]:
    """Return the keys that join a result back to its row, even when `doc_id` is null or duplicated.

    Copies of a text under different IDs get different keys.
    """
    return [doc_rank(), F.xxhash64(text_or_empty()).alias("text_hash")]


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit digest to shuffle in place of the text. A 64-bit hash would collide among billions of texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once however often array functions in `body` reference it."""
    return F.transform(F.array(value), body)[0]


def unpack_struct(struct_column: str, field_names: list[str]) -> list[Column]:
    """Expand struct fields into top-level columns. Input columns are packed in a struct to avoid name collisions."""
    return [F.col(struct_column)[name].alias(name) for name in field_names]


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the columns of `df` whose lowercased names are not in `excluded`."""
    return [name for name in df.columns if name.lower() not in excluded]


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` distinct rows for model fitting. Rows are selected by hash, so it is deterministic."""
    hash_bucket = F.pmod(F.xxhash64(*df.columns), F.lit(max(df.count(), 1)))
    return (
        df.filter(hash_bucket < 2 * max_rows)
        .distinct()
        .orderBy(hash_bucket, *df.columns)
        .limit(max_rows)
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up shuffle files when a query ends, instead of at a later garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
