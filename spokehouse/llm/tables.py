"""Schemas and helpers for the text tables in a snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from spokehouse.schemas import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = TableSpec("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = TableSpec("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = TableSpec("pages", {"page_id": "bigint", "url": "string", "html": "string"})
CONVERSATIONS = TableSpec(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(col_name), lit(""))).alias(col_name)


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_variant() -> Column:
    """Return a hash that distinguishes texts with the same or a null ``doc_id``."""
    return xxhash64("text").alias("variant")


def join_results(docs_df: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Join documents to their results on ``doc_id`` (null-safe) and ``variant``.

    The two sides are returned as ``doc`` and ``found`` structs to avoid column name collisions.
    """
    left_df = docs_df.select(struct("*").alias("doc"), document_id(), text_variant())
    right_df = results_df.select(struct("*").alias("found"))
    same_id = col("doc_id").eqNullSafe(col("found.doc_id"))
    same_text = col("variant") == col("found.variant")
    return left_df.join(right_df, same_id & same_text, how).select("doc", "found")
