"""Secret detection and redaction using known patterns and a randomness score.

Two character-level Markov models are trained on labelled samples: one on random strings and one on identifiers.
A long token is flagged as a secret if it is much more likely under the first model than under the second.
"""

import re
import string
from collections.abc import Iterator
from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from barlake.llm.batches import (
    cache_per_worker,
    map_text_batches,
    text_bytes,
    text_chunks,
)
from barlake.llm.training import draw
from barlake.sources.frames import create_dataframe

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

# Known patterns: a value of six or more characters assigned to a sensitive name, an access key id, a long hex string.
_ASSIGNMENT_PATTERN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 6
_SECRET_PATTERNS = {
    "access": re.compile(rb"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(rb"[0-9a-f]{24,}"),
}

# The characters allowed in a token, and the minimum length for a token to be scanned.
_ALPHABET = (string.ascii_letters + string.digits + "+/_-").encode()
_MIN_TOKEN_LENGTH = 20

# Common source code words, used to generate non-secret identifiers even if the corpus contains no code.
_CODE_WORDS = """
    abstract access account adapter address application argument array async attribute authentication backup base
    block buffer build cache callback change check class client column command component config connection content
    context controller count create current data default delete description directory document download element
    environment error event exception execute factory field file filter format function get global group handler
    header image index initialize input instance interface item java json key language length library limit list load
    local manager maximum message method model module name network node number object option output package page
    parameter parse path policy process project property provider public query queue read register release request
    resource response result script search security server service session set settings size source static status
    storage stream string system table target task template test thread time type update user value version view
    window with worker write zone
"""

_NUM_SYMBOLS = len(_ALPHABET) + 1
_BYTE_TO_SYMBOL = bytes(_ALPHABET.find(byte) + 1 for byte in range(256))
_TOKEN_MASK_TABLE = bytes(ord("x" if symbol else " ") for symbol in _BYTE_TO_SYMBOL)
_LONG_TOKEN_PATTERN = re.compile(b"x" * _MIN_TOKEN_LENGTH + b"x*")
_PRIOR_WEIGHT = 20
_SAMPLE_PARTITIONS = 4

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
        "randomness": pa.float64(),
    }
)


class Span(NamedTuple):
    """A finding's code point offsets. For assignments, `start` points to the name and `value_start` to the secret."""

    kind: str
    start: int
    end: int
    value_start: int
    randomness: float


class SecretModel(NamedTuple):
    """Per-trigram log ratios of the transition probabilities in random strings versus ordinary identifiers."""

    log_ratios: np.ndarray

    def randomness(self, token: bytes) -> float:
        """Return the token's mean log-likelihood ratio per character."""
        trigrams = _trigrams([token])
        return float(self.log_ratios[trigrams].mean()) if len(trigrams) else 0.0

    def spans(self, text: str, min_randomness: float) -> list[Span]:
        """Return the secret spans in `text`, sorted by start offset and then by kind."""
        # Encode one byte per code point so that byte offsets match text offsets.
        data = text.encode("ascii", "replace")
        spans = []
        if b"=" in data or b":" in data:
            matches = (
                match
                for match in _ASSIGNMENT_PATTERN.finditer(data)
                if len(match[2]) >= _MIN_ASSIGNED_LENGTH
            )
            spans += [
                Span("assign", *match.span(), match.start(2), self.randomness(match[2]))
                for match in matches
            ]
        value_ranges = {(span.value_start, span.end) for span in spans}
        for token in _LONG_TOKEN_PATTERN.finditer(data.translate(_TOKEN_MASK_TABLE)):
            start, end = token.span()
            for kind, pattern in _SECRET_PATTERNS.items():
                for match in pattern.finditer(data, start, end):
                    spans.append(
                        Span(
                            kind,
                            *match.span(),
                            match.start(),
                            self.randomness(match[0]),
                        )
                    )
                    value_ranges.add(match.span())
            if (start, end) not in value_ranges and (
                randomness := self.randomness(data[start:end])
            ) >= min_randomness:
                spans.append(Span("random", start, end, start, randomness))
        return sorted(
            spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
        )


def generate_training_tokens(
    docs: DataFrame, max_documents: int = 200, num_random_tokens: int = 40_000
) -> DataFrame:
    """Generate synthetic training samples (`text`, `label`) for use when no labelled data is available.

    Identifiers (label 0) combine words from up to `max_documents` of `docs` and common source code words, using
    standard naming conventions. Horizontal rules and table borders are also labelled 0. Random strings (label 1) are
    hashes of a counter in common key encodings.
    """
    spark = docs.sparkSession
    sampled_docs = draw(docs.select("doc_id", "text"), max_documents).repartition(
        _SAMPLE_PARTITIONS
    )
    word_pattern = lit(r"(?<![\w+/])[a-z]++(?![\w+/])")
    corpus_words = sampled_docs.select(
        regexp_extract_all(lower("text"), word_pattern, 0).alias("words")
    )
    hashed_words = transform(
        lit(_CODE_WORDS.split()),
        lambda word: struct(xxhash64(word, "id"), word.alias("word")),
    )
    code_words = spark.range(0, 40, numPartitions=1).select(
        sort_array(hashed_words)["word"]
    )
    word_trigrams = corpus_words.union(code_words).selectExpr(
        "inline(transform(words, (word, at) -> struct(word AS a, get(words, at + 1) AS b, get(words, at + 2) AS c)))"
    )
    identifiers = word_trigrams.dropna().selectExpr(
        """elt(1 + pmod(hash(a, b, c), 8),
            concat(a, b, c), concat_ws('_', a, b, c), concat_ws('-', a, b, c), concat_ws('/', a, b, c),
            concat(a, initcap(b), initcap(c)), concat(initcap(a), initcap(b), initcap(c)),
            upper(concat(a, '_', b, c)), concat(a, b, elt(1 + pmod(hash(a), 3), '_', '-', '/'), pmod(hash(b, c), 99999))
        ) AS text""",
        "0 AS label",
    )
    digests = spark.range(0, num_random_tokens, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 256) AS digits"
    )
    random_tokens = digests.withColumn(
        "letters", expr("base64(unhex(digits))")
    ).selectExpr(
        """elt(1 + int(id % 6),
            digits, upper(digits), letters, translate(letters, '+/', '-_'),
            upper(translate(letters, '+/', '')), lower(translate(letters, '+/', ''))
        ) AS text""",
        "1 AS label",
    )
    patterns = [
        *_ALPHABET.decode(),
        *map("".join, permutations("+/_-", 2)),
        "+----",
        "+--------",
    ]
    separators = create_dataframe(
        spark, [(pattern * 40, 0) for pattern in patterns], random_tokens.schema
    ).coalesce(1)
    return identifiers.union(separators).union(random_tokens)


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit a character trigram model on all `samples` (`text`, `label`; 1 is random, 0 ordinary, others are ignored).

    The model has a fixed size of about 1 MB. If there are no samples, it flags no tokens as random.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _NUM_SYMBOLS**3), np.int64)
        for batch in batches:
            for label, label_counts in enumerate(counts):
                texts = batch["text"].filter(batch["label"].to_numpy() == label)
                for chunk in text_chunks(texts):
                    label_counts += np.bincount(
                        _trigrams(texts[chunk].to_pylist()), minlength=len(label_counts)
                    )
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": indices, "times": counts.ravel()[indices]})

    valid_samples = samples.filter("label IN (0, 1)").select(
        text_bytes().alias("text"), col("label").cast("int")
    )
    indices, totals = (
        valid_samples.mapInArrow(count_trigrams, "cell long, times long")
        .groupBy("cell")
        .sum("times")
        .toArrow()
        .columns
    )
    counts = np.zeros(2 * _NUM_SYMBOLS**3)
    counts[indices.to_numpy()] = totals.to_numpy()
    p_ordinary, p_random = map(
        _transition_probabilities,
        counts.reshape(2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS),
    )
    return SecretModel(np.log(p_random / p_ordinary).astype(np.float32).ravel())


def find_secrets(
    docs: DataFrame, model: SecretModel, min_randomness: float = 1.0
) -> DataFrame:
    """Scan each row's full text and return `doc_id` and `spans` (see `Span`), sorted by start, then `SECRET_KINDS`.

    The three known patterns use leftmost, non-overlapping matching within a kind; different kinds may overlap.
    Any other token of 20 or more characters is flagged as `random` if it scores at least `min_randomness`.

    Null or empty text produces no spans. Rows are processed independently, including duplicates and rows with a null
    id. Other columns are ignored, and empty input returns an empty result.
    """
    get_model = cache_per_worker(docs.sparkSession, SecretModel, *model)

    def scan_batch(texts: list[bytes]) -> list[list[Span]]:
        return [
            get_model().spans(text.decode(errors="replace"), min_randomness)
            for text in texts
        ]

    return docs.select(
        "doc_id", map_text_batches(scan_batch, pa.list_(_SPAN_TYPE)).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_randomness: float = 1.0,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret that `find_secrets` detects in `text` with `placeholder`, preserving all rows and columns.

    Overlapping secrets share one placeholder, and only the value of an assignment is redacted. `n_chars`, if present,
    is recomputed for redacted rows. Rows without secrets are unchanged, including those with null text.
    """
    get_model = cache_per_worker(docs.sparkSession, SecretModel, *model)

    def redact_batch(texts: list[bytes]) -> list[str | None]:
        decoded = (text.decode(errors="replace") for text in texts)
        return [
            _redact_text(text, get_model().spans(text, min_randomness), placeholder)
            for text in decoded
        ]

    redacted_text = map_text_batches(redact_batch, pa.string())
    updates: dict[str, Column] = {"text": coalesce(redacted_text, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            length(redacted_text).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumns(updates)


def _redact_text(text: str, spans: list[Span], placeholder: str) -> str | None:
    """Return the redacted text, or None if there are no spans, to avoid sending unchanged text back to the JVM."""
    segments, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*segments, text[cursor:]]) if spans else None


def _trigrams(tokens: list[bytes]) -> np.ndarray:
    """Encode the trigram ending at each token character as an integer. Bytes outside the alphabet map to symbol 0."""
    symbols = np.frombuffer(
        b"  ".join([b"", *tokens]).translate(_BYTE_TO_SYMBOL), np.uint8
    ).astype(np.int64)
    return ((symbols[:-2] * _NUM_SYMBOLS + symbols[1:-1]) * _NUM_SYMBOLS + symbols[2:])[
        symbols[2:] > 0
    ]


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(symbol | previous two), smoothing rare contexts by using each lower n-gram order as the prior."""
    probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        probs = (ngram_counts + _PRIOR_WEIGHT * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + _PRIOR_WEIGHT
        )
    return probs
