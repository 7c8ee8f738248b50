"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import queries
from quotemill.llm.documents import filter_kept_documents
from quotemill.llm.exact_dedup import find_exact_duplicates
from quotemill.llm.jobs import materialize_to_parquet
from quotemill.llm.simhash import find_near_duplicates
from quotemill.llm.substring_dedup import remove_repeated_passages


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the classifier rejects, including null and blank texts. Does not deduplicate."""
    return filter_kept_documents(
        docs, queries.score_quality_from_labels(spark, docs, sf_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, keep="largest"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the smallest id. Blank texts form one cluster."""
    clusters = find_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )
    return filter_kept_documents(docs, clusters)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and drop emptied rows.

    `n_chars` is recomputed for shortened texts. Rows with nothing removed, such as those with null
    text, are unchanged.
    """
    other_columns = F.struct("*").withField("text", F.lit("")).alias("others")
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", other_columns), queries.PASSAGE_WORDS
    )
    is_unchanged = F.col("n_removed") == 0
    row = F.col("others").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("others.n_chars")).otherwise(
            F.length("text")
        )
        row = row.withField("n_chars", n_chars)
    remaining_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return remaining_df.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's token ids into sequences. Null or empty text yields only the EOS token."""
    return queries.pack_for_training(docs)


PIPELINE_STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each to shared Parquet storage."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
