import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm import quality, queries
from tests.builders import make_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words_of

LABELS_SCHEMA = "doc_id BIGINT, label INT"


def junk(seed):
    """Generate synthetic, deliberately corrupted text."""
    words = generate_text(seed, 80).split()
    return ["!! ".join(words).upper(), "$$$ ".join(words), " ".join(words[:2] * 40)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, junk(n) if n % 4 == 0 else generate_text(n, 20 + n)) for n in range(200)
    ] + make_edge_case_rows()
    labels = [(n, int(n % 4 > 0)) for n in range(200)]
    labels += [(1, 1), (9001, 1), (9004, None), (None, 0)]
    return quality.fit_quality_model(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels), 150
    )


def test_scores_unseen_texts_and_edge_cases(spark, model):
    rows = [
        (n, junk(n) if n % 2 else generate_text(n, 90)) for n in range(1000, 1060)
    ] + make_edge_case_rows()
    host = F.when(F.col("doc_id") % 3 == 0, "example.org")
    scored = quality.score_quality(
        documents(spark, rows), model, host, F.lit(None)
    ).collect()
    assert len(scored) == len(rows)
    assert all(0 <= row.score <= 1 for row in scored)
    by_id = {row.doc_id: row for row in scored}
    assert all(by_id[n].kept == (n % 2 == 0) for n in range(1000, 1060))
    assert {by_id[n].score for n, text in rows if n and not words_of(text)} == {0}


def test_site_prior_shifts_neutral_scores_according_to_sample_size(spark, model):
    # This model rates 1-word texts as low quality, 7-word as high quality and 3-word as neutral.
    knots = np.zeros_like(model.knots)
    knots[:, 0] = np.log([2, 8, 8, 8, 8])
    weights = np.zeros_like(model.weights)
    weights[[0, -1]] = 16, -8
    length_model = quality.QualityModel(knots, weights, 0.5)
    site_counts = {
        "http://www.good.example/a/": (40, 0),
        "http://good.example/b/": (36, 4),
        "http://GOOD.example/new/": (0, 0),
        "http://bad.example/a/": (0, 40),
        "http://bad.example/b/": (4, 36),
        "http://mixed.example/docs/": (30, 0),
        "http://mixed.example/ads/": (0, 30),
        "http://sparse.example/a/": (0, 1),
        "not a url": (0, 0),
    }
    rows = [
        (site_index if n_words == 3 else None, "word " * n_words, url + "page")
        for site_index, (url, (n_good, n_bad)) in enumerate(site_counts.items())
        for n_words in [3, *[7] * n_good, *[1] * n_bad]
    ]
    docs = make_df(spark, "doc_id BIGINT, text STRING, url STRING", rows)
    site_columns = quality.url_host(F.col("url")), quality.url_section(F.col("url"))
    scored = (
        quality.score_quality(docs, length_model, *site_columns)
        .dropna(subset="doc_id")
        .orderBy("doc_id")
    )
    good, _, new, bad, _, manuals, ads, sparse, no_host = (
        row.score for row in scored.collect()
    )
    assert bad < sparse < no_host < new < good
    assert ads < 0.2 < 0.8 < manuals
    assert math.isclose(no_host, 0.5, abs_tol=0.01)


def test_handles_empty_labels_and_documents(spark):
    docs = documents(spark, [(1, "Some words.")])
    empty_docs = documents(spark, [])
    untrained_model = quality.fit_quality_model(
        empty_docs, make_df(spark, LABELS_SCHEMA, [])
    )
    site_columns = F.lit("host"), F.lit("path")
    assert [
        row.kept
        for row in quality.score_quality(docs, untrained_model, *site_columns).collect()
    ] == [True]
    assert (
        quality.score_quality(empty_docs, untrained_model, *site_columns).collect()
        == []
    )


def test_query_is_accurate_on_held_out_labels(spark, larger_dir):
    labels = queries.read_table(spark, larger_dir, "labels")
    predictions = (
        queries.quality_scores(spark, larger_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert (
        np.mean([row.predicted == row.quality for row in predictions.collect()]) > 0.97
    )
