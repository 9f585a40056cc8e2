"""End-to-end tests for the corpus pipeline. The toxic texts are synthetic test data."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline
from swipelake.scaling.staging import stage
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.builders import add_conflicting_columns, rows, words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, docs, labels):
    add_conflicting_columns(rows(spark, DOCUMENTS_SCHEMA, docs)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    rows(spark, "doc_id long, toxic int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    texts = [" ".join(words(rng, 80, 300)) for _ in range(110)]
    texts[100:] = [f"{text} moron" for text in texts[100:]]
    texts += [
        texts[0].replace(" ", "\n"),
        texts[1] + " more",
        " ".join(words(rng, 3000)),
        None,
        "",
    ]
    docs = [
        (doc_id, text, None, "a" if doc_id % 4 else None, None)
        for doc_id, text in enumerate(texts)
    ]
    docs += [docs[2], (None, "no id", "en", "a", 5)]
    data_dir = write_tables(
        spark,
        tmp_path,
        docs,
        [(doc_id, int(doc_id >= 100)) for doc_id in range(0, 110, 2)],
    )

    results = {None: spark.read.parquet(f"{data_dir}/documents.parquet")}
    previous_df = results[None]
    for name, stage_fn in corpus_pipeline.STAGES:
        results[name] = previous_df = stage(
            stage_fn(spark, previous_df, data_dir)
        ).frame
    ids = {
        name: values(result, "doc_id", by="doc_id") for name, result in results.items()
    }
    assert ids["toxicity"] == [None, 0, 1, 2, *range(2, 100), 110, 111, 112, 113, 114]
    assert ids["exact_dedup"] == [None, *range(100), 111, 112, 113]
    assert ids["near_dedup"] == [None, *range(100), 112, 113]
    assert set(ids["source_mix"]) < set(ids["near_dedup"])
    assert len(set(ids["source_mix"])) < len(ids["source_mix"])
    assert results["source_mix"].dtypes == results[None].dtypes

    mixed = results["source_mix"].collect()
    digests = [
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in mixed
    ]
    assert_same_rows(
        results["byte_bpe"].select("doc_id", "decoded_sha256").collect(), digests
    )
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).collect(), results["byte_bpe"].collect()
    )


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
