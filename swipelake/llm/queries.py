"""Entry points that run each corpus operator with production settings: ``query(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
Vocabularies are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from swipelake.llm.byte_bpe import BytePairCodec, encode_documents
from swipelake.llm.exact_dedup import find_exact_duplicates
from swipelake.llm.language_id import identify_languages, train_language_model
from swipelake.llm.mixing import mix_sources
from swipelake.llm.near_dedup import find_near_duplicates
from swipelake.llm.neighbours import find_nearest_neighbours
from swipelake.llm.rows import is_held_out
from swipelake.llm.suffix_dedup import remove_repeated_passages
from swipelake.llm.token_files import read_token_files, write_token_files
from swipelake.llm.tokenizing import TextTokenizer
from swipelake.llm.toxicity import score_toxicity, train_toxicity_model
from swipelake.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    label_pages_by_content,
    classify_urls,
)
from swipelake.scaling.staging import scratch_folder

URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
QUERY_STRIDE = 100

EXACT_DUPLICATES_SQL = r"""
WITH tidied AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM tidied
WINDOW same AS (PARTITION BY text)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS (
    SELECT doc_id,
           list_distinct([
               array_to_string(words[n:n + 4], ' ')
               FOR n IN range(1, greatest(len(words) - 4, sign(len(words))) + 1)
           ]) AS runs
    FROM split
),
shingles AS (SELECT doc_id, len(runs) AS size, unnest(runs) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reachable(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT one, target FROM links JOIN reachable ON other = doc_id
)
SELECT doc_id, len(runs) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets
JOIN (SELECT doc_id, min(target) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
"""


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for the training split, excluding the 20% holdout set."""
    return table(spark, data_dir, "labels").filter(~is_held_out())


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a vocabulary file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def url_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's content-based reputation."""
    pages = table(spark, data_dir, "pages")
    return classify_urls(pages, label_pages_by_content(pages), URL_RULES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50+ words across documents, returning the spans and cleaned text."""
    return remove_repeated_passages(table(spark, data_dir).select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model without the holdout labels and score every document."""
    docs = table(spark, data_dir)
    model = train_toxicity_model(docs, training_labels(spark, data_dir))
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id with the same whitespace-normalised text."""
    return find_exact_duplicates(table(spark, data_dir))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec.from_file(vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    return encode_documents(table(spark, data_dir), codec, decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(table(spark, data_dir))


def forest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours of every 100th vector."""
    vectors = table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its near-duplicate cluster."""
    return find_near_duplicates(table(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = table(spark, data_dir)
    model = train_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to temporary token files and read back a summary of each document."""
    path = vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    tokenizer = TextTokenizer.from_file(path, by_word=True)
    output_dir = scratch_folder(spark, "tokens").uri
    write_token_files(table(spark, data_dir), output_dir, tokenizer, END_OF_DOCUMENT_ID)
    return read_token_files(spark, output_dir, with_ids=False)
