"""Jobs that run each corpus operator with production settings on the full tables in a data directory.

A ``.sql`` file in this directory named after a job defines that job's expected result for documents with unique ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from estate_analytics.llm import (
    decontamination,
    language,
    licenses,
    line_dedup,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    tokens,
)
from estate_analytics.llm.pii_candidates import BASE_KINDS
from estate_analytics.llm.pii_examples import generate_synthetic_examples

SEQUENCE_TOKENS = 4096


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return true for the 25% of documents held out from language model training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id among its near-duplicates."""
    grouped = simhash.group_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=3, max_distance=3
    )
    return grouped.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out documents."""
    docs = read_corpus(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the strict matches."""
    detections = pii.detect_pii(
        read_corpus(spark, data_dir),
        pii.train_span_model(generate_synthetic_examples(spark)),
    )
    base_spans = F.filter("spans", lambda span: span["base"])

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 256) -> DataFrame:
    """Assign each document to a shard."""
    return sharding.assign_shards(read_corpus(spark, data_dir), shards)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    return licenses.scan_licenses(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the benchmark items that each document contains."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return decontamination.find_contamination(
        docs, read_corpus(spark, data_dir, "benchmark")
    ).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed boilerplate (detected per source) and keep/drop decision."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "source")
    return quality.apply_quality_rules(docs, host="source").drop("text", "source")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_plan(read_corpus(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each piece of ``docs`` a position in a training sequence, replacing its token ids with a checksum."""
    pieces = tokens.tokenize_into_pieces(docs, SEQUENCE_TOKENS)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line passages that occur earlier in the corpus."""
    return line_dedup.remove_repeated_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )


JOBS = (
    near_duplicate_groups,
    document_languages,
    personal_data_spans,
    document_shards,
    document_licenses,
    benchmark_leaks,
    quality_verdicts,
    packed_pieces,
    deduplicated_lines,
)
