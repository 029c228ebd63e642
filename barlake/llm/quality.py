"""A document quality classifier using attention-based multiple-instance learning over all passages.

Labels are document-level only. Each document is a bag of passages; training is implemented in `attention`.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from barlake.llm.attention import AttentionNetwork, Bags, fit_network
from barlake.llm.batches import splitmix64, map_text_batches, concat_ranges, split_words
from barlake.llm.training import labelled_sample

PASSAGE_WORDS = 64

# Character classes. Two additional classes cover all remaining ASCII and all non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "'\"()-",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (k for k, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            len(_CHAR_CLASSES) + byte // 128,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 64
_NUM_REPETITION_FEATURES = 3
_NUM_FEATURES = (
    _NUM_CHAR_CLASSES**2
    + _WORD_LENGTH_BINS
    + _WORD_BUCKETS
    + _NUM_REPETITION_FEATURES
    + 1
)

_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.int64(), "key_passage": pa.int64()}
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_bytes: int = 16 << 20,
    steps: int = 400,
    seed: int = 0,
) -> AttentionNetwork:
    """Fit a model to `labels` (`doc_id`, `label`; 1 is good) using up to `max_documents` texts and `max_bytes` total.

    If either class is missing, the model always predicts the smoothed positive rate, or 0.5 if there are no examples.
    """

    def extract_features(texts: list[bytes]) -> list[bytes]:
        bags = encode_passages(texts)
        return [
            doc_features.tobytes()
            for doc_features in np.split(bags.instances, bags.starts()[1:])
        ]

    sample = labelled_sample(docs, labels, max_documents, max_bytes)
    rows = sorted(
        sample.select(
            "draw",
            "label",
            map_text_batches(extract_features, pa.binary()).alias("passages"),
        ).collect()
    )
    instances = np.frombuffer(
        b"".join(row.passages for row in rows), np.float32
    ).reshape(-1, _NUM_FEATURES)
    bag_sizes = np.array(
        [len(row.passages) // (_NUM_FEATURES * instances.itemsize) for row in rows],
        np.int64,
    )
    return fit_network(
        Bags(instances, bag_sizes), np.array([row.label for row in rows]), steps, seed
    )


def score_quality(docs: DataFrame, model: AttentionNetwork) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1, higher is better), the number of `passages` and `key_passage` for each row.

    The score depends only on the document's full text. Null or empty text counts as one empty passage. `key_passage`
    is the index of the passage with the highest attention weight, taking the first on ties. Rows are processed
    independently, including duplicates and rows with a null id. Other columns are ignored, and empty input returns an
    empty result.
    """
    return docs.select("doc_id", _predict_quality(model).alias("judgement")).select(
        "doc_id", "judgement.*"
    )


def filter_by_quality(
    docs: DataFrame, model: AttentionNetwork, min_score: float
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least `min_score`, preserving all columns."""
    return docs.filter(_predict_quality(model)["score"] >= lit(min_score))


def encode_passages(texts: list[bytes]) -> Bags:
    """Split each text evenly into passages of up to `PASSAGE_WORDS` words and compute a feature vector for each.

    The features are the relative frequencies of character-class bigrams, word lengths, hashed words and three types
    of word repetition, plus the word count as a fraction of `PASSAGE_WORDS`. All are square-root transformed.
    """
    words = split_words(texts)
    word_counts = np.bincount(words.text, minlength=len(texts))
    bag_sizes = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    bag_starts = np.cumsum(bag_sizes) - bag_sizes
    num_passages = int(bag_sizes.sum())
    passage_ids = (
        bag_starts[words.text]
        + concat_ranges(word_counts) * bag_sizes[words.text] // word_counts[words.text]
    )

    def compute_frequencies(
        group_ids: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            group_ids * num_bins + values, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    # Assign each character bigram to the word it starts in, so features do not depend on adjacent texts.
    char_classes = _BYTE_TO_CHAR_CLASS[words.data]
    class_bigrams = (char_classes[:-1] * _NUM_CHAR_CLASSES + char_classes[1:])[
        words.data[:-1] > 32
    ]

    has_prev = np.diff(words.text, prepend=-1) == 0
    prev_hash = np.where(has_prev, np.roll(words.hash, 1), 0)
    prev_prev_hash = np.where(has_prev, np.roll(prev_hash, 1), 0)
    trigram_hash = (
        splitmix64(splitmix64(prev_prev_hash + words.text.view(np.uint64)) + prev_hash)
        + words.hash
    )
    repeat_masks = (
        words.hash == prev_hash,
        _duplicate_mask(words.hash + passage_ids.view(np.uint64)),
        _duplicate_mask(trigram_hash),
    )

    features = [
        compute_frequencies(
            np.repeat(passage_ids, words.length), class_bigrams, _NUM_CHAR_CLASSES**2
        ),
        compute_frequencies(
            passage_ids,
            np.minimum(words.length, _WORD_LENGTH_BINS) - 1,
            _WORD_LENGTH_BINS,
        ),
        compute_frequencies(
            passage_ids, (words.hash % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS
        ),
        *(compute_frequencies(passage_ids, mask, 2)[:, 1] for mask in repeat_masks),
        np.bincount(passage_ids, minlength=num_passages) / PASSAGE_WORDS,
    ]
    return Bags(np.sqrt(np.column_stack(features), dtype=np.float32), bag_sizes)


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _predict_quality(model: AttentionNetwork) -> Column:
    def predict(texts: list[bytes]) -> list[tuple]:
        bags = encode_passages(texts)
        output = model.apply(bags)
        weights_by_doc = np.split(output.attention, bags.starts()[1:])
        return [
            (score, len(weights), weights.argmax())
            for score, weights in zip(output.score, weights_by_doc)
        ]

    return map_text_batches(predict, _PREDICTION_TYPE)
