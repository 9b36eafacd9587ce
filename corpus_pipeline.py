"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last return the ``documents`` schema
and drop any extra columns. Nulls are preserved in columns that a stage does not read, and empty
input gives empty output. See each stage's operator for edge cases in text, ids and tie-breaking.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from spokehouse.llm.decontamination import drop_contaminated
from spokehouse.llm.divergence import filter_by_quality
from spokehouse.llm.jaccard import drop_near_duplicates
from spokehouse.llm.packing import pack_documents
from spokehouse.llm.repeats import drop_repeats
from spokehouse.llm.tables import BENCHMARK, DOCUMENTS
from spokehouse.llm.tokens import default_tokenizer_path
from spokehouse.operators.rows import repartition_scan
from spokehouse.session import build_session, checkpoint
from spokehouse.sources.snapshot import read_input


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, too short, repetitive, or unlike any language."""
    return filter_by_quality(repartition_scan(DOCUMENTS.conform(docs)))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact matches, near matches and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(DOCUMENTS.conform(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, drop documents left empty, and recompute ``n_chars``."""
    deduped_df = drop_repeats(DOCUMENTS.conform(docs))
    return DOCUMENTS.conform(deduped_df.withColumn("n_chars", length("text")))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Decontaminate the corpus by dropping documents that contain a benchmark item."""
    benchmark_df = read_input(spark, sf_dir, BENCHMARK)
    return drop_contaminated(repartition_scan(DOCUMENTS.conform(docs)), benchmark_df)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in a packed sequence."""
    return pack_documents(docs, default_tokenizer_path())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each as Parquet in the shared directory."""
    df = read_input(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        df = checkpoint(stage(spark, df, sf_dir))
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder to write the packed pieces to")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
