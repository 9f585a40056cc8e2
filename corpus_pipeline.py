"""Pipeline that turns raw documents into a shuffled, tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
returns the input for the next stage. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipelake.llm import queries
from swipelake.llm.byte_bpe import BytePairCodec, encode_documents
from swipelake.llm.exact_dedup import drop_exact_duplicates
from swipelake.llm.mixing import mix_sources
from swipelake.llm.near_dedup import drop_near_duplicates
from swipelake.llm.toxicity import drop_toxic, train_toxicity_model
from swipelake.scaling.staging import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``docs`` and drop flagged rows. Null and empty texts are kept."""
    return drop_toxic(
        docs, train_toxicity_model(docs, queries.training_labels(spark, sf_dir))
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, plus all rows with no words or no id."""
    return drop_near_duplicates(docs)


def rebalance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to balance the sources, then shuffle. Null counts as its own source."""
    return mix_sources(docs, annotate=False)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token count, token ``ids`` and SHA-256 of the decoded bytes.

    Upsampled documents produce one row per copy. A null or empty text has no token ids.
    """
    codec = BytePairCodec.from_file(queries.vocabulary_path(queries.BYTE_VOCABULARY))
    return encode_documents(docs, codec, decode=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", rebalance_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising intermediate results as Parquet."""
    docs = queries.table(spark, sf_dir)
    previous_staged = None
    *intermediate_stages, (_, final_transform) = STAGES
    for _, transform in intermediate_stages:
        staged = stage(transform(spark, docs, sf_dir))
        if previous_staged:
            previous_staged.discard()
        docs, previous_staged = staged.frame, staged
    return final_transform(spark, docs, sf_dir)
