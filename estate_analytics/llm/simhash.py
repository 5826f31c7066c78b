"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, struct

from estate_analytics.llm.batches import iter_text_chunks
from estate_analytics.llm.documents import document_key, unique_column_name
from estate_analytics.llm.vantage_trees import MAX_SHARD_POINTS, find_hamming_edges
from estate_analytics.operators.graph import connected_components
from estate_analytics.operators.joins import lookup_join
from estate_analytics.sources.workspace import materialize

SEED = 42
VOTE_BATCH_SIZE = 16_384


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash as a signed long: a bit is 1 if set in over half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Duplicate shingles are
    counted. A text with fewer words forms a single shingle; a null text or one with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(
                [_simhash(text.lower().split(), shingle_words) for text in texts],
                pa.int64(),
            )

    return simhash(text)


def group_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_shard_points: int = MAX_SHARD_POINTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. Texts with no words
    all have fingerprint zero and form one group. ``component_id`` is null if every id in the group is null.
    Duplicate rows are preserved; other columns are dropped.
    """
    grouped_df = _with_representatives(
        docs_df, shingle_words, max_distance, max_shard_points
    )
    return grouped_df.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_shard_points: int = MAX_SHARD_POINTS,
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` group: the one with the minimum id, with all columns.

    Ties on id are broken by text hash. Among exact duplicates, an arbitrary row is kept.
    """
    # Using plain columns as the key lets the join reuse the deduplication's partitioning without reshuffling the texts.
    key_cols = {
        unique_column_name(docs_df, field): field for field in ("id", "text_hash")
    }
    grouped_df = _with_representatives(
        docs_df, shingle_words, max_distance, max_shard_points
    )
    representatives_df = (
        grouped_df.filter(col("document") == col("leader.document"))
        .select("document.*")
        .distinct()
        .toDF(*key_cols)
    )
    deduped_df = docs_df.withColumns(
        {name: document_key()[field] for name, field in key_cols.items()}
    ).dropDuplicates(list(key_cols))
    return deduped_df.join(representatives_df, list(key_cols), "left_semi").drop(
        *key_cols
    )


def _with_representatives(
    docs_df: DataFrame, shingle_words: int, max_distance: int, max_shard_points: int
) -> DataFrame:
    """Return each row's ``document`` key, id and fingerprint, with its group's first key and id as ``leader``.

    A partial aggregate deduplicates fingerprints before the search, regardless of how often they repeat.
    """
    simhash = fingerprint(col("text"), shingle_words).alias("fingerprint")
    hashed_df = materialize(
        docs_df.select(document_key().alias("document"), "doc_id", simhash)
    )
    first_doc = F.min(
        struct(isnull("doc_id").alias("unnumbered"), "document", "doc_id")
    )
    points_df = materialize(
        hashed_df.groupBy("fingerprint").agg(first_doc.alias("leader"))
    )
    components_df = connected_components(
        find_hamming_edges(points_df, max_distance, max_shard_points)
    )
    labeled_df = materialize(
        points_df.join(
            components_df.toDF("fingerprint", "component"), "fingerprint", "left"
        )
    )
    members_df = labeled_df.filter("component IS NOT NULL")
    representatives_df = members_df.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    mapping_df = lookup_join(
        members_df.drop("leader"), representatives_df, "component"
    ).unionByName(labeled_df.filter("component IS NULL"))
    return lookup_join(hashed_df, mapping_df, "fingerprint")


def _simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2).tobytes(), "little", signed=True
    )
