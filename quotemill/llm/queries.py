"""Corpus operators with default settings, exposed as functions of `(spark, data_dir)`.

The data directory contains the `documents`, `labels` and `embeddings` Parquet datasets. Tokenizers
are loaded from the directory set in the `TOKENIZER_DIR` environment variable. Queries whose output
would be as large as the corpus return digests instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.cluster import new_work_dir
from quotemill.llm import (
    bpe,
    exact_dedup,
    lm_scoring,
    packing,
    quality,
    simhash,
    substring_dedup,
    token_matrices,
    top_k,
    toxicity,
)

TOKENIZER_FILE = "word_bpe_49k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_TOKENS = 2048
END_ID = 1
PAD_ID = 0
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
PASSAGE_WORDS = 50


def tokenizer_path(name: str = TOKENIZER_FILE, directory: str | None = None) -> str:
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, one of five fixed folds. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def _read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(0))
    return labels.select("doc_id", F.col(column).alias("label"))


def attention_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood with a language model and word counts, holding out fold 1."""
    docs = read_table(spark, data_dir)
    rank_file = tokenizer_path(RANK_FILE)
    return lm_scoring.score_documents(docs, in_fold(1), rank_file).drop("text_hash")


def packed_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to the shared directory as token id matrices and read back its sequences."""
    path = new_work_dir(spark, "token-matrices")
    token_matrices.write_token_matrices(
        read_table(spark, data_dir),
        path,
        tokenizer_path(),
        SEQUENCE_TOKENS,
        END_ID,
        PAD_ID,
    )
    return token_matrices.read_sequences(spark, path)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components = simhash.find_near_duplicates(
        read_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return components.withColumn("fingerprint", fingerprint_hex).drop("text_hash")


def score_quality_from_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit on the labels in `data_dir` and score `docs`, with `source` as host, `lang` as path."""
    labels = _read_training_labels(spark, data_dir, "quality")
    model = quality.fit_quality_model(read_table(spark, data_dir), labels)
    return quality.score_quality(docs, model, host=F.col("source"), path=F.col("lang"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, holding out the labels of fold 0."""
    scores = score_quality_from_labels(spark, read_table(spark, data_dir), data_dir)
    return scores.select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "score",
        F.col("kept").cast("int").alias("predicted"),
        "kept",
        "evidence",
        "host_rate",
        "path_rate",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each as kept."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir), "largest"
    ).drop("text_hash")


EXACT_DUPLICATE_GROUPS_SQL = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, holding out the labels of fold 0."""
    docs = read_table(spark, data_dir)
    model = toxicity.fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic")
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", in_fold(0).alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a digest of the remaining words."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    deduplicated = substring_dedup.remove_repeated_passages(docs, PASSAGE_WORDS)
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGES_SQL = rf"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS row, doc_id,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    words AS (
        SELECT row, doc_id, len(words) AS n, unnest(words) AS word,
               unnest(range(len(words))) AS place
        FROM texts),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER (PARTITION BY row ORDER BY place
                      ROWS BETWEEN CURRENT ROW AND {PASSAGE_WORDS - 1} FOLLOWING) AS passage
        FROM words),
    repeats AS (
        SELECT row, place, word, place + {PASSAGE_WORDS} <= n
               AND (doc_id > min(doc_id) OVER (PARTITION BY passage)) IS TRUE AS repeated
        FROM windows),
    judged AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY row ORDER BY place
                      ROWS {PASSAGE_WORDS - 1} PRECEDING) AS removed
        FROM repeats)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
               AS kept_sha256
    FROM texts LEFT JOIN judged USING (row) GROUP BY row, doc_id"""


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack `docs` into training sequences and return each segment with its token ids and CRC32."""
    segments = packing.pack_sequences(docs, tokenizer_path(), SEQUENCE_TOKENS, END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack_for_training(read_table(spark, data_dir)).drop("ids")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    encoded = bpe.encode(read_table(spark, data_dir), tokenizer_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        "ids",
    )
    decoded = bpe.decode(encoded, tokenizer_path())
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product neighbors of every 50th embedding, quantized at scale 256."""
    vector = top_k.quantize(F.col("embedding"), 256).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.top_inner_products(vectors, F.col("vec_id") % 50 == 0, 5)


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    pairs AS (
        SELECT q.vec_id AS query_id, c.vec_id,
               list_inner_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id)
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score
    FROM pairs QUALIFY rank <= 5"""
