"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, regardless of column names or nulls. Null text is treated as empty, text is never
truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barlake.llm import queries
from barlake.llm.exact_dedup import drop_exact_duplicates
from barlake.llm.packing import pack
from barlake.llm.quality import fit_quality_model, filter_by_quality
from barlake.llm.secret_scan import (
    fit_secret_model,
    generate_training_tokens,
    redact_secrets,
)
from barlake.llm.simhash import drop_near_duplicates
from barlake.llm.training import training_labels
from barlake.session import build_session, new_working_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the `labels` table. Duplicate rows get the same result."""
    labels = training_labels(queries.read_table(spark, sf_dir, "labels"), "quality")
    return filter_by_quality(docs, fit_quality_model(docs, labels), queries.MIN_QUALITY)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Identical rows collapse to one."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id per connected component and all rows with a null id."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars` for redacted texts. No rows are dropped."""
    return redact_secrets(docs, fit_secret_model(generate_training_tokens(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every document, returning one row per piece with its `sequence_id`, `offset` and `ids`."""
    packed = pack(queries.token_pieces(docs), queries.SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply `STAGES` to the `documents` table and return the packed pieces.

    Each stage's output is written as Parquet to `<folder>/<stage name>` and read back as the next stage's input.
    `folder` defaults to a new directory under the session's shared directory.
    """
    folder = folder or new_working_dir(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("folder", help="a new folder for the result of each stage")
    args = parser.parse_args(arguments)
    spark = build_session()
    run(spark, args.tables, args.folder)
    for name, _ in STAGES:
        output_df = spark.read.parquet(f"{args.folder}/{name}")
        print(f"{name}: {output_df.count()} rows")


if __name__ == "__main__":
    main()
