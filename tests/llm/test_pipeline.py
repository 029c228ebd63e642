"""End-to-end tests of the corpus pipeline on synthetic data, and edge-case tests for each stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barlake.llm import queries
from barlake.schemas import LONG, TEXT, struct_of
from tests.builders import values, write_parquet
from tests.llm.corpus import documents, generate_prose, vocabulary

DOCUMENT_SCHEMA = struct_of(
    doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
)
LABEL_SCHEMA = struct_of(doc_id=LONG, quality=LONG)


def write_tables(data_dir, texts, labels):
    rows = [
        {"doc_id": doc_id, "text": text, "source": "test", "n_chars": len(text)}
        for doc_id, text in texts.items()
    ]
    write_parquet(data_dir / "documents.parquet", rows, DOCUMENT_SCHEMA)
    write_parquet(
        data_dir / "labels.parquet",
        [{"doc_id": doc_id, "quality": label} for doc_id, label in labels.items()],
        LABEL_SCHEMA,
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The low-quality texts and the password are synthetic test data.
    texts = {doc_id: generate_prose(doc_id, 60 + 20 * doc_id) for doc_id in range(60)}
    texts |= {
        doc_id: generate_prose(doc_id).replace(" ", "### ") for doc_id in range(60, 90)
    }
    labels = {doc_id: int(doc_id < 60) for doc_id in texts if doc_id % 2}
    texts |= {100: texts[1], 101: texts[2].replace(" ", "  ", 3)}
    texts[102] = f"{generate_prose(102, 200)} password: hunter2-madeup end"

    packed = corpus_pipeline.run(
        spark, write_tables(tmp_path, texts, labels), str(tmp_path / "stages")
    )

    stage_outputs = [
        spark.read.parquet(str(tmp_path / "stages" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    high_quality_ids = {*range(60), 100, 101, 102}
    assert [set(values(df, "doc_id")) for df in stage_outputs] == [
        high_quality_ids,
        high_quality_ids - {1},
    ] + [high_quality_ids - {1, 101}] * 3
    assert all(df.schema == DOCUMENT_SCHEMA for df in stage_outputs[:-1])

    redacted = texts[102].replace("hunter2-madeup", "[REDACTED]")
    assert values(stage_outputs[3].filter("doc_id = 102"), "text", "n_chars") == [
        (redacted, len(redacted))
    ]
    token_ids = (
        Tokenizer.from_file(vocabulary(queries.PACKING_TOKENIZER))
        .encode(redacted, add_special_tokens=False)
        .ids
    )
    assert values(packed.filter("doc_id = 102"), "ids") == [
        np.array([*token_ids, 1], "<u4").tobytes()
    ]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_classifier", [None, -5, 1, 2, 3, 4, 4, 2**62]),
        ("exact_dedup", [None, -5, 2, 3, 4, 2**62]),
        ("simhash_near_dedup", [None, -5, 1, 4, 4, 2**62]),
        ("secret_scan", [None, -5, 1, 2, 3, 4, 4, 2**62]),
    ],
)
def test_cleaning_stage_leaves_retained_edge_case_rows_unchanged(
    spark, odd_docs, tmp_path, name, ids
):
    result = dict(corpus_pipeline.STAGES)[name](
        spark, odd_docs, write_tables(tmp_path, {}, {})
    )
    rows = values(result)
    assert result.dtypes == odd_docs.dtypes
    assert [row[0] for row in rows] == ids and set(rows) <= set(values(odd_docs))


def test_packing_assigns_every_edge_case_row_to_a_sequence(spark, odd_docs):
    packed = corpus_pipeline.pack_sequences(spark, odd_docs, "")
    assert values(packed.filter("piece = 0 AND sequence_id >= 0"), "doc_id") == values(
        odd_docs, "doc_id"
    )


@pytest.mark.parametrize(
    "name", ["exact_dedup", "simhash_near_dedup", "best_fit_packing"]
)
def test_stage_output_is_unchanged_after_losing_shuffle_and_cache_data(
    spark, either_plan, name
):
    docs = documents(
        spark,
        [
            (doc_id, generate_prose(doc_id % 40 if doc_id % 3 else 0))
            for doc_id in range(120)
        ],
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    original_rows = sorted(result.collect())

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)

    assert sorted(result.collect()) == original_rows and len(original_rows) >= 40


def test_main_prints_row_count_per_stage(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1:3])
    data_dir = write_tables(
        tmp_path,
        {1: "same words", 2: "same words", 3: "Same  words", 4: generate_prose(4)},
        {},
    )
    corpus_pipeline.main([data_dir, str(tmp_path / "stages")])
    assert capsys.readouterr().out.splitlines() == [
        "exact_dedup: 3 rows",
        "simhash_near_dedup: 2 rows",
    ]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, {}, {})).isEmpty()
