"""End-to-end pipeline tests with one injected case per stage. The low-quality texts and password are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS,
    LABELS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    generate_text,
)
from tillproof.session import staged


def write_corpus(data_dir, texts, quality_labels):
    docs = [
        {"doc_id": i, "text": text, "source": f"s{i % 7}", "n_chars": len(text)}
        for i, text in enumerate(texts)
    ]
    labels = [
        {"doc_id": doc_id, "quality": label}
        for doc_id, label in enumerate(quality_labels)
    ]
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENTS), data_dir / "documents.parquet"
    )
    pq.write_table(pa.Table.from_pylist(labels, LABELS), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path, tokenizer):
    rng = Random(1)
    clean = [generate_text(rng, rng.randint(30, 1500)) for _ in range(60)]
    low_quality = [
        generate_text(rng, rng.randint(30, 300)).replace(" ", " | ") for _ in range(20)
    ]
    repetitive = f"{clean[0]} {clean[0]}"
    near_duplicate = clean[1].replace("\n", " ")
    with_secret = f"{generate_text(rng, 80)} token=abc123xyz"
    texts = [*clean, *low_quality, repetitive, near_duplicate, with_secret]
    data_dir = write_corpus(tmp_path, texts, [1] * 60 + [0] * 15)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir))
        assert docs.columns == DOCUMENTS.names
        outputs.append(collect_by_doc_id(docs))
    inputs = [range(len(texts)), *outputs]
    assert [sorted(set(old) - set(new)) for old, new in zip(inputs, outputs)] == [
        [80],
        list(range(60, 80)),
        [81],
        [],
    ]
    expected = dict(enumerate(clean)) | {
        82: texts[82].replace("abc123xyz", "[REDACTED]")
    }
    assert {doc_id: row.text for doc_id, row in outputs[-1].items()} == expected
    assert all(row.n_chars == len(row.text) for row in outputs[-1].values())

    totals_df = corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("n_tokens")
    assert dict(totals_df.collect()) == {
        doc_id: len(tokenizer.encode_ordinary(text))
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    list(zip(dict(corpus_pipeline.STAGES), [4, 10, 7, 10, None])),
)
def test_each_stage_handles_edge_cases_and_column_name_collisions(
    spark, tmp_path, stage, rows_left
):
    plain_text, other_text, long_text = (
        generate_text(Random(n_words), n_words) for n_words in (50, 60, 350_000)
    )
    texts = [*EDGE_CASE_TEXTS, plain_text, plain_text, other_text, long_text]
    ids = [*range(len(EDGE_CASE_TEXTS)), 10, 10, None, 11]
    colliding_cols = (
        "kept",
        "score",
        "statistics",
        "document",
        "fingerprint",
        "secret_spans",
        "n_tokens",
        "cluster_id",
    )
    docs = create_documents(spark, texts, ids).withColumns(
        {name: F.lit(name) for name in colliding_cols}
    )
    result_df = staged(
        dict(corpus_pipeline.STAGES)[stage](spark, docs, write_corpus(tmp_path, [], []))
    )
    if rows_left:
        assert result_df.dtypes == docs.dtypes
        assert (
            result_df.select(*colliding_cols).collect() == [colliding_cols] * rows_left
        )
    else:
        assert {(row.doc_id, row.bin_id is None) for row in result_df.collect()} == {
            (i, i in (0, 1)) for i in ids
        }


def test_empty_corpus_produces_empty_plan(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
