"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus tables. All stages but
the last preserve the input columns. See :mod:`estate_analytics.llm` for how the operators handle edge cases;
every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from estate_analytics.llm.decontamination import drop_contaminated
from estate_analytics.llm.documents import NON_WHITESPACE_PATTERN, unique_column_name
from estate_analytics.llm.jobs import is_held_out, build_packing_plan, read_corpus
from estate_analytics.llm.language import (
    filter_identified_documents,
    train_language_model,
)
from estate_analytics.llm.line_dedup import remove_repeated_lines
from estate_analytics.llm.simhash import drop_near_duplicates
from estate_analytics.sources.workspace import materialize

# Low enough to keep documents full of names and rare words, even when the labelled training set is small.
MIN_FAMILIARITY_SCORE = 0.1


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is unknown or uncertain, or whose text is null or contains no letters."""
    return filter_identified_documents(
        docs,
        train_language_model(docs.filter(~is_held_out())),
        min_familiarity=MIN_FAMILIARITY_SCORE,
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated three-line spans. Modified documents get an updated ``n_chars``, or are dropped if now blank."""
    removed_count_col = unique_column_name(docs, "n_lines_removed")
    is_modified = col(removed_count_col) > 0
    deduped_df = remove_repeated_lines(docs, count_as=removed_count_col).filter(
        ~is_modified | col("text").rlike(NON_WHITESPACE_PATTERN)
    )
    return deduped_df.withColumn(
        "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
    ).drop(removed_count_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Exact duplicate rows are also deduplicated."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens. A null or empty text yields only the end token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet in shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
