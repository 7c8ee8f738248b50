"""Helpers for reading documents and filtering them by operator results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.cluster import broadcast_if_small
from quotemill.llm.jobs import materialize_to_parquet

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOC_KEY = ["doc_id", "text_hash"]
DOC_KEY_SCHEMA = "doc_id long, text_hash long"


def select_keyed_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select the `DOC_KEY` columns, `text` (null becomes empty) and any named `extra_columns`."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def join_on_doc_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on `DOC_KEY`, using null-safe equality for `doc_id`."""
    right = right.withColumnsRenamed({"doc_id": "other_id", "text_hash": "other_hash"})
    same_id = F.col("doc_id").eqNullSafe(F.col("other_id"))
    joined = left.join(
        right, same_id & (F.col("text_hash") == F.col("other_hash")), how
    )
    return joined.drop("other_id", "other_hash")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `decisions` marks as `kept`, unchanged.

    If only some of the rows with the same id and text are kept, they are deduplicated to one row.
    """
    rejected = materialize_to_parquet(
        decisions.groupBy(*DOC_KEY)
        .agg(F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays"))
        .filter(~F.col("all_stay"))
    )
    keyed_rows = select_keyed_texts(docs, row=F.struct("*")).drop("text")
    kept_rows = join_on_doc_key(
        keyed_rows, broadcast_if_small(rejected.select(*DOC_KEY)), "left_anti"
    )
    duplicate_keys = rejected.filter("one_stays").select(*DOC_KEY)
    if not duplicate_keys.isEmpty():
        duplicate_rows = join_on_doc_key(
            keyed_rows, broadcast_if_small(duplicate_keys), "left_semi"
        )
        kept_rows = kept_rows.unionByName(duplicate_rows.dropDuplicates(DOC_KEY))
    return kept_rows.select("row.*")


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct `(doc_id, label)` rows deterministically by id hash.

    Rows with a null id or a label other than 0 or 1 are excluded.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").cast("int").isin(0, 1)
    )
    distinct_labels = valid_labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    ).distinct()
    return distinct_labels.orderBy(F.xxhash64("doc_id"), "label").limit(max_rows)


def get_labelled_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return `(text, label)` for the ids from `sample_labels`, deduplicated by id, then by text.

    Conflicting labels resolve to 1.
    """
    matched = select_keyed_texts(docs).join(F.broadcast(sample), "doc_id")
    max_label = F.max("label").alias("label")
    text_per_id = matched.groupBy("doc_id").agg(
        F.make_valid_utf8(F.max("text")).alias("text"), max_label
    )
    return text_per_id.groupBy("text").agg(max_label)
