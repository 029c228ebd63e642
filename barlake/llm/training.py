"""Shared classifier utilities: train/test split, selection and sampling of labelled texts, and the sigmoid."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from barlake.operators.skew import with_broadcast_hint
from barlake.session import checkpoint

FOLDS = 5

_DRAW_RANGE = 1 << 62
_SAMPLE_BYTES_PER_TASK = 2 << 20


def held_out() -> Column:
    """Return whether a row's `doc_id` hashes into the 20% holdout set."""
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def training_labels(labels: DataFrame, column: str) -> DataFrame:
    """Select `doc_id` and `column`, aliased to `label`, from the training split."""
    return labels.filter(~held_out()).select("doc_id", col(column).alias("label"))


def draw(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to `max_rows` rows by taking the lowest `draw`, a hash of `doc_id`."""
    hashed = df.withColumn("draw", pmod(xxhash64("doc_id"), lit(_DRAW_RANGE)))
    # Pre-filter so that each partition does not send its full local top-k to the final sort and limit.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        hashed.filter(col("draw") < int(fraction * _DRAW_RANGE))
        .orderBy("draw")
        .limit(max_rows)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return `text`, `label` and `draw` for up to `max_documents` distinct full texts totalling at most `max_bytes`.

    `labels` has `doc_id` and `label`; rows with a null id or a label other than 0 or 1 are ignored. Conflicting labels
    for a text resolve to the highest. Sampling depends only on the ids, not on partitioning.
    """
    sampled_labels = broadcast(draw(_filter_valid_labels(labels), max_documents))
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text").join(
        sampled_labels, "doc_id"
    )
    deduplicated = texts.groupBy("text").agg(
        F.max("label").alias("label"), F.min("draw").alias("draw")
    )
    # Drop oversized texts so that no single text dominates the byte budget.
    eligible = deduplicated.filter(octet_length("text") <= max_bytes // 4)
    sample = checkpoint(eligible.coalesce(max(1, max_bytes // _SAMPLE_BYTES_PER_TASK)))

    total_bytes = 0
    for sample_key, size_bytes in sorted(
        sample.select("draw", octet_length("text")).collect()
    ):
        total_bytes += size_bytes
        if total_bytes > max_bytes:
            return sample.filter(col("draw") < sample_key)
    return sample


def labelled_texts(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, int]:
    """Return all labelled documents (`text`, `digest`, `label`) and the total bytes of their distinct texts.

    Duplicate texts are retained, and labels are handled as in `labelled_sample`. Texts are not shuffled as long as
    the labels are small enough to broadcast.
    """
    doc_labels = checkpoint(
        _filter_valid_labels(labels)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    label_count = doc_labels.count()
    joined = docs.selectExpr("doc_id", "coalesce(text, '') AS text").join(
        with_broadcast_hint(doc_labels, label_count), "doc_id"
    )
    texts = joined.selectExpr("text", "xxhash64(text) AS digest", "label")
    by_digest = texts.selectExpr(
        "digest", "label", "octet_length(text) AS size"
    ).groupBy("digest")
    text_stats = checkpoint(
        by_digest.agg(
            F.max("size").alias("size"), expr("min(label) < max(label) AS disputed")
        )
    )
    total_bytes, conflict_count = text_stats.selectExpr(
        "coalesce(sum(size), 0)", "count_if(disputed)"
    ).first()
    if conflict_count:
        flagged = texts.join(
            with_broadcast_hint(
                text_stats.filter("disputed").drop("size"), conflict_count
            ),
            "digest",
            "left",
        )
        texts = flagged.selectExpr("text", "digest", "if(disputed, 1, label) AS label")
    return texts, total_bytes


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    return labels.selectExpr("doc_id", "try_cast(label AS int) label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)
