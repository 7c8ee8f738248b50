"""Substring deduplication against earlier documents, using relative Lempel-Ziv parsing.

1. Every window of `min_words` words has an anchor (minimizer): its n-gram with the smallest hash.
   Equal windows have equal anchors, so only ranges whose anchor occurs in another document can be
   duplicates. These candidates are split into blocks, and the rest of the corpus is pruned.
2. An index maps every window of every block to the earliest block that contains it.
3. Each block is joined to its reference blocks from the index and greedily factorized against
   their words. Factors of at least `min_words` words are the duplicate spans.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from quotemill.cluster import BROADCAST_ROW_LIMIT
from quotemill.llm import arrays
from quotemill.llm.arrays import Batches
from quotemill.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from quotemill.llm.jobs import salted_join, materialize_to_parquet, temporary
from quotemill.llm.words import Words, split_words, flatten_words

_BLOCK_WINDOWS = 512
_BLOCKS_PER_PARSE = 256
_HASH_BASE = 0x9E3779B97F4A7C15
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove passages from `text` that also occur in an earlier document.

    Adds `n_words` (before removal), `n_removed` and `removed_spans`. A word is removed if it lies
    in `min_words` consecutive words that also occur in a document with a smaller id. Spans are
    zero-based, end-exclusive word ranges. Whitespace between the remaining words is preserved, and
    texts with nothing to remove, including null texts, are unchanged.

    Repeats within one id, such as duplicate rows, remove nothing. Rows with a null id are neither
    deduplicated nor used as references. Other columns pass through, unless they share a name with
    an output column, in which case they are overwritten.
    """
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    spans = materialize_to_parquet(
        find_duplicate_spans(docs, min_words).groupBy(*DOC_KEY).agg(sorted_spans)
    )
    # The text is passed as a separate column, so the row struct only stores a not-null flag.
    row = F.struct("*").withField("text", F.col("text").isNotNull())
    rows = _join_position_lists(
        select_keyed_texts(docs, row=row), spans, "spans", "left"
    ).drop(*DOC_KEY)
    schema = "text string, n_words long, n_removed long, spans array<struct<start long, end long>>"
    deduplicated = rows.mapInArrow(
        _remove_spans, StructType.fromDDL(schema).add(rows.schema["row"])
    )
    output_row = (
        F.col("row")
        .withField("text", F.when(F.col("row.text"), F.col("text")))
        .withField("n_words", F.col("n_words"))
        .withField("n_removed", F.col("n_removed"))
        .withField("removed_spans", F.col("spans"))
    )
    return deduplicated.select(output_row.alias("row")).select("row.*")


def find_duplicate_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return duplicate spans as `doc_id`, `text_hash` and the word offsets `start` and `end`.

    Spans may overlap. Hashes are only used to find references; each factor is verified word by
    word. A 64-bit window hash collision could therefore cause that window to be missed, but never
    cause a false positive.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    texts = select_keyed_texts(docs).filter(F.col("doc_id").isNotNull())
    block_ranges = _find_candidate_blocks(texts, min_words)
    candidate_docs = _join_position_lists(
        texts, block_ranges, "stretches", "inner"
    ).dropDuplicates(DOC_KEY)
    schema = (
        f"{DOC_KEY_SCHEMA}, block long, start long, text string, windows array<long>"
    )
    with temporary(
        candidate_docs.mapInArrow(partial(_extract_blocks, min_words), schema)
    ) as blocks:
        targets = blocks.drop("windows").join(_find_reference_blocks(blocks), "block")
        earlier_refs = F.filter(
            "references", lambda reference: reference["doc_id"] < F.col("doc_id")
        )
        return materialize_to_parquet(
            targets.withColumn("references", earlier_refs["text"]).mapInArrow(
                partial(_factorize_blocks, min_words),
                f"{DOC_KEY_SCHEMA}, start long, end long",
            )
        )


def _join_position_lists(
    texts: DataFrame, positions: DataFrame, column: str, how: str
) -> DataFrame:
    """Join materialized position lists to texts, broadcasting them if small to avoid a shuffle."""
    n_entries = positions.agg(F.sum(F.size(column))).first()[0] or 0
    return texts.join(
        F.broadcast(positions) if n_entries <= BROADCAST_ROW_LIMIT else positions,
        DOC_KEY,
        how,
    )


def _find_candidate_blocks(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the `first` and `last` window of each candidate block, grouped by document.

    Block ids increase in `doc_id` order.
    """
    schema = f"{DOC_KEY_SCHEMA}, anchor long, first long, last long"
    with temporary(
        texts.mapInArrow(partial(_find_anchor_runs, min_words), schema)
    ) as anchors:
        is_shared = (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
        anchor_counts = anchors.groupBy("anchor").agg(
            F.count("*").alias("uses"), is_shared
        )
        shared_anchors = materialize_to_parquet(
            anchor_counts.filter("is_shared").drop("is_shared")
        )
        return materialize_to_parquet(
            salted_join(anchors, shared_anchors, ["anchor"], "doc_id")
            .groupBy(*DOC_KEY, F.floor(F.col("first") / _BLOCK_WINDOWS))
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .repartitionByRange(*DOC_KEY)
            .sortWithinPartitions(*DOC_KEY, "first")
            .withColumn("block", F.monotonically_increasing_id())
            .groupBy(*DOC_KEY)
            .agg(F.collect_list(F.struct("block", "first", "last")).alias("stretches"))
        )


def _find_reference_blocks(blocks: DataFrame) -> DataFrame:
    """For each block, collect the blocks where its windows first occur, at most one per window."""
    windows = blocks.select("block", F.explode("windows").alias("window"))
    key_count = F.count("*").alias("uses")
    first_occurrences = windows.groupBy("window").agg(
        F.min("block").alias("reference"), key_count
    )
    with temporary(first_occurrences.filter(F.col("uses") > 1)) as index:
        matches = salted_join(windows, index, ["window"], "block").drop("window")
        block_pairs = materialize_to_parquet(
            matches.filter(F.col("reference") < F.col("block")).distinct()
        )
    block_texts = blocks.select(F.col("block").alias("reference"), "doc_id", "text")
    ref_texts = materialize_to_parquet(
        block_pairs.groupBy("reference").agg(key_count).join(block_texts, "reference")
    )
    pairs_with_text = salted_join(block_pairs, ref_texts, ["reference"], "block")
    references = F.collect_list(F.struct("doc_id", "text")).alias("references")
    return pairs_with_text.repartition("block").groupBy("block").agg(references)


def _rolling_hashes(words: Words, width: int) -> np.ndarray:
    """Compute a polynomial hash of every `width`-word window, even across text boundaries."""
    distinct = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[words.codes]
    powers, inverses = (
        np.cumprod(np.full(len(word_hashes), pow(_HASH_BASE, sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )
    prefix_sums = np.cumulative_sum(word_hashes * powers, include_initial=True)
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return window_sums * inverses[: len(window_sums)]


def _window_positions(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of every window contained in a single text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return arrays.ranges(offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def _find_anchor_runs(min_words: int, batches: Batches) -> Batches:
    """Yield runs of consecutive windows that share an anchor, split at block boundaries."""
    for chunk in arrays.split_batches(batches, "text", arrays.CHUNK_BYTES // 2):
        words = split_words(chunk["text"])
        covered_words = max(1, min_words // 4)
        min_hashes = _rolling_hashes(words, covered_words)
        covered_ngrams = 1
        while step := min(covered_ngrams, min_words - covered_words):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered_words = covered_words + step
            covered_ngrams = covered_ngrams + step
        positions, rows = _window_positions(words.offsets, min_words)
        anchors = min_hashes[positions].view(np.int64)
        starts = positions - words.offsets[rows]
        is_run_start = arrays.run_start_mask(anchors) | (starts % _BLOCK_WINDOWS == 0)
        yield (
            chunk.select(DOC_KEY)
            .take(rows[is_run_start])
            .append_column("anchor", pa.array(anchors[is_run_start]))
            .append_column("first", pa.array(starts[is_run_start]))
            .append_column("last", pa.array(starts[np.roll(is_run_start, -1)]))
        )


def _extract_blocks(min_words: int, batches: Batches) -> Batches:
    for chunk in arrays.split_batches(batches, "text", arrays.CHUNK_BYTES // 2):
        words, offsets = flatten_words(chunk["text"])
        rows = np.repeat(np.arange(len(chunk)), chunk["stretches"].value_lengths())
        block_ids, first, last = map(
            arrays.to_numpy, chunk["stretches"].flatten().flatten()
        )
        lengths = last - first + min_words
        block_offsets = arrays.lengths_to_offsets(lengths)
        block_words = words.take(arrays.ranges(offsets[rows] + first, lengths))
        encoded = block_words.dictionary_encode()
        encoded_blocks = Words(
            encoded.dictionary, arrays.to_numpy(encoded.indices), block_offsets
        )
        hashes = _rolling_hashes(encoded_blocks, min_words)[
            _window_positions(block_offsets, min_words)[0]
        ].view(np.int64)
        windows = arrays.to_list_array(
            hashes, arrays.lengths_to_offsets(last - first + 1)
        )
        yield (
            chunk.select(DOC_KEY)
            .take(rows)
            .append_column("block", pa.array(block_ids))
            .append_column("start", pa.array(first))
            .append_column(
                "text",
                pc.binary_join(arrays.to_list_array(block_words, block_offsets), " "),
            )
            .append_column("windows", windows)
        )


def _factorize_blocks(min_words: int, batches: Batches) -> Batches:
    for batch in batches:
        for offset in range(0, len(batch), _BLOCKS_PER_PARSE):
            blocks = batch.slice(offset, _BLOCKS_PER_PARSE)
            factors = [
                *find_long_factors(blocks["text"], blocks["references"], min_words)
            ]
            rows, starts, lengths = np.array(factors, np.int64).reshape(-1, 3).T.copy()
            starts += arrays.to_numpy(blocks["start"])[rows]
            yield (
                blocks.select(DOC_KEY)
                .take(rows)
                .append_column("start", pa.array(starts))
                .append_column("end", pa.array(starts + lengths))
            )


def find_long_factors(
    targets: pa.Array, references: pa.ListArray, min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Greedily factorize each target against its own references, yielding `(row, start, length)`.

    A plain greedy parse would miss a match that crosses the end of a factor. The search therefore
    resumes at the first window that extends past that boundary, so factors may overlap.
    """
    words = split_words(pa.concat_arrays([targets, references.flatten()]))
    hashes = _rolling_hashes(words, min_words).view(np.int64)
    starts, rows = _window_positions(words.offsets[: len(targets) + 1], min_words)
    ref_offsets = words.offsets[len(targets) :]
    ref_starts, blocks = _window_positions(ref_offsets, min_words)

    # Adding the row index to the hashes scopes each target's lookups to its own references.
    keys = (
        hashes[ref_starts]
        + np.repeat(np.arange(len(targets)), references.value_lengths())[blocks]
    )
    order = np.argsort(keys)
    keys = keys[order]
    target_keys = hashes[starts] + rows
    candidates = np.flatnonzero(
        arrays.to_numpy(pc.is_in(target_keys, value_set=pa.array(keys)))
    )

    cursor = 0
    while cursor < len(candidates):
        window = candidates[cursor]
        start = starts[window]
        row = rows[window]
        key = target_keys[window]
        suffix = words.codes[start : words.offsets[row + 1]]
        matches = np.sort(
            order[keys.searchsorted(key) : keys.searchsorted(key, "right")]
        )
        length = max(
            _common_prefix_length(
                suffix, words.codes[ref_starts[match] : ref_offsets[blocks[match] + 1]]
            )
            for match in matches[arrays.run_start_mask(blocks[matches])]
        )
        if length >= min_words:
            yield row, start - words.offsets[row], length
        cursor = candidates.searchsorted(window + max(length - min_words, 0), "right")


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    is_equal = a[: len(b)] == b[: len(a)]
    return len(is_equal) if is_equal.all() else int(is_equal.argmin())


def _remove_spans(batches: Batches) -> Batches:
    for chunk in arrays.split_batches(batches, "text"):
        data, byte_offsets = arrays.from_binary_array(chunk["text"])
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_word_start = in_word & ~np.roll(in_word, 1)
        text_starts = byte_offsets[:-1][np.diff(byte_offsets) > 0]
        is_word_start[text_starts] = in_word[text_starts]
        word_starts = np.flatnonzero(is_word_start)
        offsets = word_starts.searchsorted(byte_offsets)

        spans = [
            _merge_spans(doc_spans or []) for doc_spans in chunk["spans"].to_pylist()
        ]
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        for row, doc_spans in enumerate(spans):
            if doc_spans:
                starts = (
                    word_starts[offsets[row] : offsets[row + 1]] - byte_offsets[row]
                )
                texts[row] = _remove_spans_from_text(texts[row], starts, doc_spans)
        yield pa.record_batch(
            {
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": np.diff(offsets),
                "n_removed": [
                    sum(end - start for start, end in doc_spans) for doc_spans in spans
                ],
                "spans": pa.array(spans, _SPANS_TYPE),
                "row": chunk["row"],
            }
        )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _remove_spans_from_text(
    text: bytes, word_starts: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove each span and its trailing whitespace, plus leading whitespace if it ends the text."""
    boundaries = [0, *np.append(word_starts, len(text))[np.ravel(spans)], len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        remaining_text.rstrip() if spans[-1][1] == len(word_starts) else remaining_text
    )
