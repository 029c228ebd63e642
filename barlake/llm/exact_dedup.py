"""Exact deduplication: find duplicate fingerprints with counting quotient filters, then verify byte for byte.

Each partition counts its fingerprints in one filter per fingerprint range. The filters for each range are merged,
and texts are compared only for rows whose fingerprint occurs more than once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    desc,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barlake.llm.groups import GroupSizes
from barlake.llm.quotient_filter import QuotientFilter, merge_filter_entries
from barlake.session import checkpoint

DEDUP_COLUMNS = ("keep_id", "group_size", "kept")

# Fingerprints are sharded by their high bits (`shard`); each filter stores only the low bits.
_FILTER_SCHEMA = pa.schema(
    {"source": pa.int64(), "shard": pa.int64(), "filter": pa.binary()}
)


def mark_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = 63, fan_out_bits: int = 7
) -> DataFrame:
    """Add `keep_id` (the largest id among identical texts), `group_size` and `kept` to every row of `docs`.

    Texts are compared byte for byte regardless of length, with null treated as empty. Exactly one row per group is
    kept, even if that row is duplicated. Null ids rank lowest. Other columns pass through unless their name matches
    one of the three added columns. Empty input returns an empty result. Lowering `fingerprint_bits` gives smaller
    filters and more text comparisons, but never changes the result.
    """
    docs = docs.drop(*DEDUP_COLUMNS)
    # Use positional aliases to avoid collisions between input columns and internal columns.
    aliases = {name: f"column_{idx}" for idx, name in enumerate(docs.columns)}
    id_col = aliases["doc_id"]
    text = coalesce(aliases["text"], lit("")).cast("binary")
    fingerprint = shiftrightunsigned(xxhash64(text), 64 - fingerprint_bits)
    df = docs.toDF(*aliases.values()).withColumn("fingerprint", fingerprint)

    dup_groups = GroupSizes(
        find_duplicate_fingerprints(df, fingerprint_bits, fan_out_bits), ["fingerprint"]
    )
    if dup_groups.is_broadcast:
        resolved = (
            dup_groups.join(df, id_col)
            .where("members IS NULL")
            .selectExpr(*aliases.values(), id_col, "1L", "true")
        )
        # Repartition explicitly; otherwise the window shuffle would carry a second copy of each text as its key.
        salted = dup_groups.join(df, id_col, "inner").repartition(
            "fingerprint", "_slice"
        )
    else:
        # The shuffle that joins in the counts also co-locates duplicates, so no text needs to be shuffled twice.
        non_skewed, skewed = dup_groups.by_slicing(df)
        partition_cols = ["fingerprint", "_slice", when(col("members") > 1, text)]
        resolved = dup_groups.join(non_skewed, id_col).select(
            *aliases.values(), *_dedup_columns(partition_cols, id_col, lit(1))
        )
        salted = dup_groups.join(skewed, id_col, "inner")
    verified = _verify_duplicates_by_slice(salted, id_col, text, dup_groups.slices)
    return (
        verified.select(*aliases.values(), *DEDUP_COLUMNS)
        .union(resolved)
        .toDF(*aliases, *DEDUP_COLUMNS)
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `mark_exact_duplicates`, preserving all input columns regardless of name."""
    nested = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    deduped = mark_exact_duplicates(nested).where("kept")
    return deduped.select(
        *(
            "text" if name == "text" else deduped["others"][name].alias(name)
            for name in docs.columns
        )
    )


def find_duplicate_fingerprints(
    df: DataFrame, bits: int, fan_out_bits: int
) -> DataFrame:
    """Return each `bits`-bit `fingerprint` that occurs more than once in `df`, with its count as `members`.

    Each merge combines the filters of up to 2^`fan_out_bits` sources and splits the result into as many narrower
    ranges. A merge therefore handles about one input partition's worth of fingerprints, whatever the partition count.
    """
    fingerprints = df.select(
        "fingerprint", spark_partition_id().cast("long").alias("source")
    )
    num_sources = fingerprints.rdd.getNumPartitions()
    bits = max(bits - fan_out_bits, 0)
    filters = fingerprints.mapInArrow(
        _make_filter_builder(bits), from_arrow_schema(_FILTER_SCHEMA)
    )
    while num_sources > 1 << fan_out_bits:
        num_sources = -(-num_sources >> fan_out_bits)
        bits = max(bits - fan_out_bits, 0)
        merge_groups = filters.withColumn(
            "source", shiftright("source", fan_out_bits)
        ).groupBy("source", "shard")
        filters = merge_groups.applyInArrow(_make_filter_merger(bits), filters.schema)
    return filters.groupBy("shard").applyInArrow(
        _extract_duplicates, "fingerprint long, members long"
    )


def _verify_duplicates_by_slice(
    salted: DataFrame, id_col: str, text: Column, num_slices: Column
) -> DataFrame:
    """Add `DEDUP_COLUMNS` by comparing texts within each slice, then only their representatives across slices."""
    _, copy_count, is_representative = _dedup_columns(
        ["fingerprint", "_slice", text], id_col, lit(1)
    )
    variant = dense_rank().over(
        Window.partitionBy("fingerprint", "_slice").orderBy(text)
    )
    candidates = checkpoint(
        salted.withColumns(
            {"variant": variant, "copies": copy_count, "leads": is_representative}
        )
    )

    # If a fingerprint has only one slice, the variant number is enough to identify the text.
    dedup_key = when(num_slices > 1, text).otherwise(
        col("variant").cast("string").cast("binary")
    )
    join_keys = ["fingerprint", "_slice", "variant"]
    results = candidates.where("leads").select(
        *join_keys, *_dedup_columns(["fingerprint", dedup_key], id_col, col("copies"))
    )
    return candidates.join(results.hint("shuffle_hash"), join_keys).withColumn(
        "kept", col("leads") & col("kept")
    )


def _dedup_columns(
    partition_cols: list[Column | str], id_col: str, copy_count: Column
) -> list[Column]:
    """Build the `DEDUP_COLUMNS` window expressions over `partition_cols`, counting each row `copy_count` times."""
    id_window = Window.partitionBy(*partition_cols).orderBy(desc(id_col))
    full_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    exprs = (
        F.max(id_col).over(full_window),
        F.sum(copy_count).over(full_window),
        row_number().over(id_window) == 1,
    )
    return [expr.alias(name) for expr, name in zip(exprs, DEDUP_COLUMNS)]


def _make_filter_builder(bits: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition := list(batches):
            value_counts = np.unique(
                pa.Table.from_batches(partition)["fingerprint"].to_numpy(),
                return_counts=True,
            )
            yield from _build_sharded_filters(
                partition[0]["source"][0].as_py(), *value_counts, bits
            ).to_batches()

    return build


def _make_filter_merger(bits: int):
    def merge(filters: pa.Table) -> pa.Table:
        return _build_sharded_filters(
            filters["source"][0].as_py(), *_merged(filters), bits
        )

    return merge


def _extract_duplicates(filters: pa.Table) -> pa.Table:
    fingerprints, counts = _merged(filters)
    return pa.table(
        {"fingerprint": fingerprints[counts > 1], "members": counts[counts > 1]}
    )


def _build_sharded_filters(
    source: int, fingerprints: np.ndarray, counts: np.ndarray, bits: int
) -> pa.Table:
    shards, starts = np.unique(fingerprints >> bits << bits, return_index=True)
    splits = zip(
        shards, np.split(fingerprints, starts[1:]), np.split(counts, starts[1:])
    )
    filters = [
        QuotientFilter.of(values - shard, freqs, bits).to_bytes()
        for shard, values, freqs in splits
    ]
    return pa.table([[source] * len(shards), shards, filters], schema=_FILTER_SCHEMA)


def _merged(filters: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    low_bits, counts = merge_filter_entries(
        map(QuotientFilter.from_bytes, filters["filter"].to_pylist())
    )
    return filters["shard"][0].as_py() + low_bits, counts
