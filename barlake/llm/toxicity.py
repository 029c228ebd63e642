"""Toxicity scoring by the log-likelihood ratio of two Kneser-Ney bigram models, for toxic and ordinary text.

Unigrams and bigrams both use Kneser-Ney continuation counts: an n-gram counts once per distinct preceding word.
Duplicate documents, boilerplate and repeated words therefore do not inflate the counts.

Most n-grams are too rare, or too evenly distributed, to discriminate between classes. For these, both models use
counts pooled across classes, and they share the backoff mass freed by discounting. Class-specific counts are used
only where the classes differ significantly, so sampling noise does not outweigh a few insults in a long text.

Spark computes and stores counts over all labelled texts. Pooled counts cancel in the ratio, so scoring tasks need
only the n-grams with class-specific counts, plus two aggregates for each context that has a frequent bigram.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log, log1p, tanh, when

from barlake.llm.batches import (
    splitmix64,
    cache_per_worker,
    map_text_batches,
    split_words,
    text_bytes,
    text_chunks,
)
from barlake.llm.training import labelled_texts
from barlake.operators.skew import broadcast_if_small
from barlake.session import checkpoint, new_working_dir

DISCOUNT = 0.75

# N-grams below this count back off to the next lower order.
_MIN_COUNT = 3
# Minimum G-test statistic (p = 0.001) and minimum ratio between class rates for using class-specific counts.
_SIGNIFICANCE_THRESHOLD = 10.83
_MIN_RATE_RATIO = 3.0

# Approximate bytes of text a task processes at once, both when extracting and when counting trigrams.
_COUNTED_BYTES = 4 << 20

_TRIGRAM_COLUMNS = ("context", "word", "before")
_COUNT_COLUMNS = ("ordinary", "toxic", "followers", "kept")

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class KneserNeyTables(NamedTuple):
    """Lookup tables for both models, keyed by hashed `words` and `bigrams`, with one column per class (ordinary first).

    P(word | context) is the `bigram_mass` plus the context's `backoff` times the word's `word_chance`.
    Each value array has an extra last row, used as the default for unknown keys.
    """

    words: np.ndarray
    word_chance: np.ndarray
    backoff: np.ndarray
    bigrams: np.ndarray
    bigram_mass: np.ndarray


class NgramCounts(NamedTuple):
    """Per-class counts of frequent `words` and `bigrams`; the `telling` column flags discriminative ones.

    For a word used as a context, `followers` is its total bigram count and `kept` is the discounted count of its
    frequent bigrams. The per-class `totals` and the `vocabulary` size cover all words, while the `kept` field is the
    total discounted count of frequent words.
    """

    words: DataFrame
    bigrams: DataFrame
    totals: np.ndarray
    vocabulary: int
    kept: float


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the logistic calibration that maps their log-likelihood ratio to a probability.

    `contrast` is pruned to the entries where the models differ. It gives the same ratios as the full `tables`.
    """

    counts: NgramCounts
    contrast: KneserNeyTables
    slope: float
    intercept: float

    @cached_property
    def tables(self) -> KneserNeyTables:
        """The full models, collected to the driver for inspection. Not needed for scoring."""
        return _estimate_kneser_ney(self.counts)


class LanguageModels:
    """`KneserNeyTables` indexed for lookup by hash."""

    def __init__(self, *tables: np.ndarray):
        self._tables = KneserNeyTables(*tables)
        self._words, self._bigrams = pd.Index(self._tables.words), pd.Index(
            self._tables.bigrams
        )

    def chances(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each hashed word given its context."""
        tables = self._tables
        bigram_mass = tables.bigram_mass.take(
            self._bigrams.get_indexer(splitmix64(contexts) + words), axis=0
        )
        backoff = tables.backoff.take(self._words.get_indexer(contexts), axis=0)
        return bigram_mass + backoff * tables.word_chance.take(
            self._words.get_indexer(words), axis=0
        )

    def log_ratios(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's mean log-likelihood ratio (toxic vs. ordinary) per word, or 0 if it has no words."""
        text_indices, words = hash_words(texts)
        ordinary, toxic = self.chances(_previous_words(text_indices, words), words).T
        word_counts = np.bincount(text_indices, minlength=len(texts))
        return np.bincount(
            text_indices, np.log(toxic / ordinary), len(texts)
        ) / np.maximum(word_counts, 1)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on the full text of every document in `labels` (`doc_id`, `label`; 1 is toxic).

    Counts are written to the shared working directory. Unless both classes have examples, the model predicts the
    smoothed toxic base rate for every text, or 0.5 if there are no examples.
    """
    texts, size_bytes = labelled_texts(docs, labels)
    counts = _count_ngrams(texts, size_bytes)
    contrast = _estimate_kneser_ney(_filter_discriminative_counts(counts))
    scored = texts.select(
        "digest", _log_ratio(docs.sparkSession, contrast).alias("value"), "label"
    )
    deduplicated = scored.groupBy("digest", "label").agg(F.max("value").alias("value"))
    return ToxicityModel(
        counts, contrast, *_fit_logistic(checkpoint(deduplicated.drop("digest")))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, the per-word `log_ratio` over the full text, and the calibrated `score` from 0 to 1.

    Text that is null or has no words gets log ratio 0 and score 0. Rows are scored independently, including duplicates
    and rows with a null id. Other columns are ignored, and empty input gives an empty result.
    """
    has_words = col("text").rlike(r"[^\x00-\x20\p{Punct}]").alias("has_words")
    log_ratios = docs.select(
        "doc_id",
        has_words,
        _log_ratio(docs.sparkSession, model.contrast).alias("log_ratio"),
    )
    score = 0.5 + 0.5 * tanh((model.slope * col("log_ratio") + model.intercept) / 2)
    return log_ratios.select(
        "doc_id",
        "log_ratio",
        when(col("has_words"), score).otherwise(0.0).alias("score"),
    )


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index and hash, after lowercasing and replacing ASCII punctuation with spaces."""
    lowercased = (text.decode(errors="replace").lower().encode() for text in texts)
    words = split_words([text.translate(_PUNCTUATION_TO_SPACE) for text in lowercased])
    return words.text, words.hash


def _previous_words(text_indices: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash of the word preceding each word, or 0 at the start of a text."""
    return np.where(np.diff(text_indices, prepend=-1) == 0, np.roll(words, 1), 0)


def _log_ratio(spark: SparkSession, tables: KneserNeyTables) -> Column:
    get_models = cache_per_worker(spark, LanguageModels, *tables)
    return map_text_batches(lambda texts: get_models().log_ratios(texts), pa.float64())


def _count_ngrams(texts: DataFrame, size: int) -> NgramCounts:
    """Count the n-grams in `size` bytes of labelled `texts`.

    Bigrams are hash-partitioned over a 2D grid, with the row chosen by context and the column by word. This limits
    skew by spreading a common word over many cells, while confining its partial counts to one row and one column.
    """
    spark = texts.sparkSession
    side = max(ceil(sqrt(size / _COUNTED_BYTES)), 1)
    packed = texts.select(text_bytes().alias("text"), "label").mapInArrow(
        partial(_pack_trigrams, side), "cell int, label int, trigrams int, data binary"
    )
    cells = packed.repartitionById(side**2, "cell").groupBy("cell")
    partial_counts = cells.applyInArrow(
        _count_cell,
        "context long, word long, ordinary long, toxic long, followers long, kept double",
    )
    counts = partial_counts.groupBy("context", "word").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    counts.write.parquet(counts_dir := new_working_dir(spark, "toxicity"))
    stored_counts = spark.read.schema(counts.schema).parquet(counts_dir)

    words = stored_counts.where("context IS NULL")
    bigrams = stored_counts.where("context IS NOT NULL")
    is_frequent = f"greatest(ordinary + toxic, followers) >= {_MIN_COUNT}"
    discounted_sum = (
        f"sum(greatest(ordinary + toxic - {DISCOUNT}D, 0)) FILTER (WHERE {is_frequent})"
    )
    sums = words.selectExpr(
        "sum(ordinary)", "sum(toxic)", "count_if(ordinary + toxic > 0)", discounted_sum
    ).first()
    *totals, vocab_size, retained_mass = (value or 0 for value in sums)
    class_columns = (
        "ordinary",
        "toxic",
        _is_discriminative(_smoothed_class_proportions(np.array(totals))).alias(
            "telling"
        ),
    )
    frequent_words = words.where(is_frequent).select(
        "word", *class_columns, "followers", "kept"
    )
    return NgramCounts(
        frequent_words,
        bigrams.select("context", "word", *class_columns),
        np.array(totals),
        vocab_size,
        retained_mass,
    )


def _pack_trigrams(
    side: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the hashed trigrams of each text chunk as one compressed row per grid cell and label."""
    for batch in batches:
        for chunk in text_chunks(batch["text"], _COUNTED_BYTES):
            text_indices, words = hash_words(batch["text"][chunk].to_pylist())
            if not len(words):
                continue
            contexts = _previous_words(text_indices, words)
            cell = (contexts % side * side + words % side).astype(np.int32)
            group_keys = 2 * cell + batch["label"][chunk].to_numpy()[text_indices]
            # Also sort by the leading hash bits, so identical bigrams are adjacent and compress better.
            order = np.argsort(
                group_keys.astype(np.uint64) << 33 | contexts >> 45 << 14 | words >> 50
            )
            trigrams = np.stack(
                [contexts, words, _previous_words(text_indices, contexts)]
            ).take(order, axis=1)
            unique_keys, starts, sizes = np.unique(
                group_keys[order], return_index=True, return_counts=True
            )
            data = [
                pa.compress(group.tobytes(), "zstd", asbytes=True)
                for group in np.split(trigrams, starts[1:], axis=1)
            ]
            columns = [unique_keys // 2, unique_keys % 2, sizes.astype(np.int32), data]
            yield pa.record_batch(columns, ["cell", "label", "trigrams", "data"])


def _count_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a grid cell's frequent bigram counts, plus partial word counts (null context) from all its bigrams."""
    trigrams = _distinct_trigrams(batches)
    bigrams = trigrams.groupby(
        ["context", "word"], sort=False, as_index=False
    ).label.agg(both="size", toxic="sum")
    bigrams["ordinary"] = bigrams.both - bigrams.toxic
    is_frequent = bigrams.both >= _MIN_COUNT
    word_counts = (
        (bigrams[["ordinary", "toxic"]] > 0).groupby(bigrams.word, sort=False).sum()
    )
    follower_counts = pd.DataFrame(
        {"followers": bigrams.both, "kept": is_frequent * (bigrams.both - DISCOUNT)}
    )
    context_counts = follower_counts.groupby(
        bigrams.context.rename("word"), sort=False
    ).sum()
    schema = pa.schema(
        {
            name: pa.float64() if name == "kept" else pa.int64()
            for name in ("context", "word", *_COUNT_COLUMNS)
        }
    )
    for counts in (
        bigrams[is_frequent].assign(followers=0, kept=0.0),
        word_counts.reset_index().assign(context=None, followers=0, kept=0.0),
        context_counts.reset_index().assign(context=None, ordinary=0, toxic=0),
    ):
        yield pa.RecordBatch.from_pandas(counts, schema, preserve_index=False)


def _distinct_trigrams(batches: Iterator[pa.RecordBatch]) -> pd.DataFrame:
    """Decompress trigrams, deduplicating incrementally so that duplicate texts cannot exhaust memory."""
    chunks, pending_count = [], 0

    def deduplicate_chunks() -> pd.DataFrame:
        return pd.DataFrame(
            np.hstack(chunks).T, columns=[*_TRIGRAM_COLUMNS, "label"], copy=False
        ).drop_duplicates()

    for batch in batches:
        for label, size, data in zip(
            batch["label"].to_pylist(), batch["trigrams"].to_pylist(), batch["data"]
        ):
            hashes = np.frombuffer(
                pa.decompress(
                    data.as_buffer(), 8 * len(_TRIGRAM_COLUMNS) * size, "zstd"
                ),
                np.int64,
            )
            chunks.append(np.vstack([hashes.reshape(-1, size), np.full(size, label)]))
            pending_count += size
            if pending_count > max(_COUNTED_BYTES // 4, chunks[0].shape[1]):
                chunks, pending_count = [deduplicate_chunks().to_numpy().T], 0
    return deduplicate_chunks()


def _filter_discriminative_counts(counts: NgramCounts) -> NgramCounts:
    """Keep only the counts that do not cancel in the likelihood ratio."""
    discriminative_words = counts.words.where("telling").selectExpr(
        "word", "true AS in_telling_word"
    )
    flagged_bigrams = counts.bigrams.join(
        broadcast_if_small(discriminative_words), "word", "left"
    )
    bigrams = checkpoint(
        flagged_bigrams.where("telling OR in_telling_word").drop("in_telling_word")
    )
    end_words = broadcast_if_small(
        bigrams.selectExpr("word", "true AS ends_bigram").distinct()
    )
    words = (
        counts.words.join(end_words, "word", "left")
        .where("telling OR ends_bigram OR kept > 0")
        .drop("ends_bigram")
    )
    return counts._replace(words=words, bigrams=bigrams)


def _estimate_kneser_ney(counts: NgramCounts) -> KneserNeyTables:
    """Estimate both models from `counts`, each normalized over the vocabulary plus one unknown token."""
    words = counts.words.toArrow()
    bigrams = counts.bigrams.toArrow()
    shares = _smoothed_class_proportions(counts.totals)
    keys = words["word"].to_numpy().view(np.uint64)
    context_keys, word_keys = (
        bigrams[name].to_numpy().view(np.uint64) for name in ("context", "word")
    )
    context_indices, word_indices = (
        pd.Index(keys).get_indexer(hashes) for hashes in (context_keys, word_keys)
    )

    is_discriminative = np.append(words["telling"].to_numpy(), False)
    pooled, per_class = _discount_counts(
        np.vstack([_class_counts(words), [0, 0]]), shares, is_discriminative
    )
    backoff_mass = max(counts.totals.sum() - counts.kept, DISCOUNT)
    class_mass = counts.kept + backoff_mass + (per_class - pooled).sum(axis=0)
    unigram_probs = (per_class + backoff_mass / (counts.vocabulary + 1)) / class_mass
    # Scale the backoff by class mass so that a word with pooled counts has the same weight in both classes.
    backoff_scale = class_mass / (counts.kept + backoff_mass)

    # A discriminative word must not become likely in the other class just because it follows a common word.
    pooled, per_class = _discount_counts(
        _class_counts(bigrams),
        shares,
        bigrams["telling"].to_numpy() | is_discriminative[word_indices],
    )
    follower_counts, retained_mass = (
        np.append(words[name].to_numpy(), 0)[:, None] for name in ("followers", "kept")
    )
    backoff_mass = (np.maximum(follower_counts, 1) - retained_mass) * backoff_scale
    class_deltas = np.column_stack(
        [
            np.bincount(context_indices, column, len(retained_mass))
            for column in (per_class - pooled).T
        ]
    )
    total = backoff_mass + retained_mass + class_deltas
    bigram_mass = np.vstack([per_class / total[context_indices], [0, 0]])
    return KneserNeyTables(
        keys,
        unigram_probs,
        backoff_mass / total,
        splitmix64(context_keys) + word_keys,
        bigram_mass,
    )


def _class_counts(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["ordinary"].to_numpy(), table["toxic"].to_numpy()])


def _smoothed_class_proportions(totals: np.ndarray) -> np.ndarray:
    return (totals + 1) / (totals.sum() + 2)


def _is_discriminative(shares: np.ndarray) -> Column:
    """Test whether an n-gram's class distribution differs from the overall `shares`, by G-test and rate ratio."""
    counts = col("ordinary"), col("toxic")
    total = greatest(counts[0] + counts[1], lit(1))
    classes = list(zip(counts, shares.tolist()))
    g_statistic = 2 * sum(
        count * log(greatest(count, lit(1)) / (total * share))
        for count, share in classes
    )
    rates = [count / share for count, share in classes]
    return (g_statistic >= _SIGNIFICANCE_THRESHOLD) & (
        greatest(*rates) >= _MIN_RATE_RATIO * least(*rates)
    )


def _discount_counts(
    counts: np.ndarray, shares: np.ndarray, is_discriminative: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discounted pooled counts and per-class counts.

    Per-class counts are rescaled to the full corpus for discriminative n-grams, and equal the pooled counts otherwise.
    """
    pooled = np.maximum(counts.sum(axis=1, keepdims=True) - DISCOUNT, 0)
    return pooled, np.where(
        is_discriminative[:, None], np.maximum(counts - DISCOUNT, 0) / shares, pooled
    )


def _fit_logistic(df: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression of `label` on `value` and return its slope and intercept.

    Uses Newton's method on Spark aggregates over all of `df`. Platt's smoothed targets keep the coefficients finite
    when the classes are separable.
    """
    positives, negatives = df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    target = when(col("label") == 1, (positives + 1) / (positives + 2)).otherwise(
        1 / (negatives + 2)
    )
    value = col("value")

    def compute_loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logit = float(weights[0]) * value + float(weights[1])
        probability = 0.5 + 0.5 * tanh(logit / 2)
        loss = greatest(logit, lit(0.0)) + log1p(exp(-F.abs(logit))) - target * logit
        error = probability - target
        variance = probability * (1 - probability)
        terms = (
            loss,
            error * value,
            error,
            variance * value * value,
            variance * value,
            variance,
        )
        sums = np.array([total or 0.0 for total in df.agg(*map(F.sum, terms)).first()])
        return sums[0], np.linalg.solve(
            np.array([sums[3:5], sums[4:6]]) + 1e-9 * np.eye(2), sums[1:3]
        )

    weights = np.zeros(2)
    loss, step = compute_loss_and_step(weights)
    for _ in range(100):
        if np.all(np.abs(step) <= 1e-5 * (1 + np.abs(weights))):
            break
        next_loss, next_step = compute_loss_and_step(weights - step)
        if next_loss <= loss:
            weights, loss, step = weights - step, next_loss, next_step
        else:
            step = step / 4
    slope, intercept = weights - step
    return float(slope), float(intercept)
