from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill.llm import arrays
from quotemill.llm.jobs import (
    most_frequent_filter,
    salted_join,
    materialize_to_parquet,
    temporary,
)
from quotemill.llm.words import WordCache, split_words
from quotemill.session import session_settings
from quotemill.sources.storage import StoragePath
from tests.llm.corpus import words_of


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\u00a0aé"), max_size=6))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["cut off", *texts]).slice(1))
    word_lists = arrays.to_list_array(words.distinct.take(words.codes), words.offsets)
    assert word_lists.to_pylist() == [*map(words_of, texts)]


def test_split_and_coalesce_batches_preserve_rows_and_order():
    texts = ["x" * size for size in (0, 3, 500, 0, 7, 7, 7, 90)]
    chunks = [*arrays.split_batches([pa.record_batch({"text": texts})], "text", 10)]
    assert len(chunks) > 3
    assert [
        text
        for batch in arrays.coalesce_batches(chunks, 3)
        for text in batch["text"].to_pylist()
    ] == texts


def test_word_cache_retains_frequent_words_and_evicts_rare_words():
    cache_misses = Counter()

    def compute_lengths(words):
        cache_misses.update(words.to_pylist())
        return pa.array([len(word) for word in words.to_pylist()], pa.int64())

    cache = WordCache(compute_lengths, max_bytes=300)
    for i in [*range(100), *range(100)]:
        words = [f"rare{i}", "common"]
        assert cache(pa.array(words)).to_pylist() == [*map(len, words)]
    assert (cache_misses["common"], cache_misses["rare50"]) == (1, 2)


def test_most_frequent_filter_never_exceeds_limit(spark):
    df = spark.range(100).select(
        F.when(F.col("id") < 3, 1000).otherwise(7).alias("uses")
    )
    counts = [
        df.filter(most_frequent_filter(df, limit, F.lit(True))).count()
        for limit in (2, 50, 100)
    ]
    assert counts == [0, 3, 100]


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    join_key = F.when(F.col("id") % 3 > 0, -1).otherwise(F.col("id"))
    skewed_df = spark.range(30_000).withColumn("key", join_key)
    lookup = materialize_to_parquet(
        skewed_df.groupBy("key").agg(F.count("*").alias("uses"))
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(
        spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": 16}
    ):
        joined = salted_join(skewed_df, lookup, ["key"], "id")
        result = joined.select("id", F.spark_partition_id().alias("task")).toArrow()
    assert sorted(result["id"].to_pylist()) == [*range(30_000)]
    assert np.bincount(result["task"]).max() < 5_000


def test_temporary_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with temporary(spark.range(3)) as df:
        path = df.inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in path
    assert not StoragePath(spark, path).exists()
