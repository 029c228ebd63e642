"""Corpus queries that run the operators with production settings, given a Spark session and a data directory.

The input tables are `documents` (`doc_id`, `text`), `labels` (`doc_id`, `quality`, `toxic`) and `embeddings`
(`vec_id`, `embedding`, `label`). Vocabulary files are loaded from `tokenizer_dir`, which defaults to the
TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from barlake.llm.embedding_dedup import embedding_components
from barlake.llm.exact_dedup import DEDUP_COLUMNS, mark_exact_duplicates
from barlake.llm.licenses import COMMON_NOTICES, find_license_notices
from barlake.llm.packing import split_into_pieces, pack
from barlake.llm.quality import fit_quality_model, score_quality
from barlake.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    fit_secret_model,
    generate_training_tokens,
)
from barlake.llm.sentence_pieces import PieceCodec
from barlake.llm.simhash import near_duplicate_components
from barlake.llm.toxicity import fit_toxicity_model, score_toxicity
from barlake.llm.training import held_out, training_labels

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
MIN_COSINE = 0.98


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces of at most one sequence length, with token `ids` and their `ids_crc32` checksum."""
    pieces = split_into_pieces(
        docs,
        _tokenizer_path(tokenizer_dir, PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 4096-token sequences, with a checksum instead of its ids."""
    return pack(
        token_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
            "ids"
        ),
        SEQUENCE_TOKENS,
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the group's canonical document, and the SHA-256 of the text."""
    docs = read_table(spark, data_dir, "documents")
    hashed_docs = docs.selectExpr(
        "doc_id", "text", "sha2(coalesce(text, ''), 256) AS text_sha256"
    )
    return mark_exact_duplicates(hashed_docs).select(
        "doc_id", *DEDUP_COLUMNS, "text_sha256"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near-duplicates."""
    components = near_duplicate_components(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices. Base metrics count only exact name matches of the four common licenses.

    `score` is the best notice's edit similarity (1 - edits / phrase length), or 0 if there are no notices.
    """
    scanned_docs = find_license_notices(read_table(spark, data_dir, "documents"))
    base_notices = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*COMMON_NOTICES),
    )
    return scanned_docs.withColumn("base", base_notices).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(notices.label)), ',') AS labels",
        "coalesce(array_max(transform(notices, notice -> 1 - notice.edits / length(notice.phrase))), 0D) AS score",
        "array_join(transform(notices, own -> concat_ws(':', own.label, own.start, own.end)), ',') AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled high quality. Training excludes held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, training_labels(read_table(spark, data_dir, "labels"), "quality")
    )
    return _select_predictions(score_quality(docs, model), MIN_QUALITY)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the spans that match known patterns."""
    docs = read_table(spark, data_dir, "documents")
    spans_sql_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    pattern_spans_sql = spans_sql_template.format(
        "filter(spans, span -> span.kind != 'random')"
    )
    return find_secrets(
        docs, fit_secret_model(generate_training_tokens(docs))
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({pattern_spans_sql}, 256) AS base_sha256",
        f"{spans_sql_template.format('spans')} AS spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled toxic. Training excludes held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, training_labels(read_table(spark, data_dir, "labels"), "toxic")
    )
    return _select_predictions(score_toxicity(docs, model), MIN_TOXICITY)


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    codec = PieceCodec(spark, _tokenizer_path(tokenizer_dir, PIECE_MODEL))
    encoded_docs = codec.encode(read_table(spark, data_dir, "documents"), verify=True)
    return encoded_docs.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "round_trip"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cosine near-duplicate links within its label, and its component's canonical vector."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE, within="label"
    )


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    detail_columns = scored_docs.drop("doc_id", "score").columns
    return scored_docs.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *detail_columns
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
