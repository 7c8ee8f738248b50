"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a join."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.decoders import Decoder

from quotemill.llm import arrays
from quotemill.llm.arrays import Batches
from quotemill.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_on_doc_key,
    select_keyed_texts,
)
from quotemill.llm.jobs import cache_per_worker, materialize_to_parquet, temporary
from quotemill.llm.subwords import SubwordEncoder, Vocabulary, read_vocabulary
from quotemill.llm.words import (
    count_words,
    lookup_word_indices,
    split_by_frequency,
    split_words,
)
from quotemill.session import session_settings

# Sending a row to Python costs far more than a lookup, so each joined row holds several token ids.
_IDS_PER_ROW = 8
_ROWS_PER_POOL = 10_000

# A task that encodes and then decodes runs two Python workers, so use small batches to save memory.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": arrays.CHUNK_BYTES * 3 // 4
}
_TEXT_CHUNK_BYTES = arrays.CHUNK_BYTES // 4


def encode(
    docs: DataFrame, tokenizer_path: str, max_frequent_words: int = 500_000
) -> DataFrame:
    """Tokenize each row into `doc_id`, `text_hash`, `ids` and `id_bytes` (little-endian int32).

    Each distinct word is encoded once into a lookup table, and up to `max_frequent_words` of the
    most frequent entries are broadcast. The remaining words are joined to the table, and their ids
    are joined back by document key and position. The ids match the tokenizer's output exactly,
    without truncation, padding or added special tokens.

    Null, empty and blank texts produce no ids. Duplicate rows and rows with a null `doc_id` are
    encoded normally.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    texts = select_keyed_texts(docs)
    with (
        session_settings(docs.sparkSession, _SMALL_BATCH_CONF),
        temporary(_build_word_table(texts, vocabulary)) as word_table,
    ):
        frequent_words, rare_words = split_by_frequency(word_table, max_frequent_words)
        schema = f"{DOC_KEY_SCHEMA}, position int, word string"
        rare_occurrences = texts.mapInArrow(
            partial(_extract_rare_words, frequent_words), schema
        )
        with temporary(
            rare_occurrences.join(rare_words, "word").drop("word")
        ) as matched:
            sorted_by_position = F.sort_array(
                F.collect_set(F.struct("position", "ids"))
            )
            rare_ids = materialize_to_parquet(
                matched.groupBy(*DOC_KEY).agg(
                    sorted_by_position["ids"].alias("rare_ids")
                )
            )
    # Pre-compress the texts: with only Spark's shuffle compression they would be 50% larger.
    compressed = texts.mapInArrow(_compress_texts, f"{DOC_KEY_SCHEMA}, text binary")
    return join_on_doc_key(compressed, rare_ids, "left").mapInArrow(
        partial(_assemble_token_ids, frequent_words, vocabulary.dtype),
        f"{DOC_KEY_SCHEMA}, ids array<int>, id_bytes binary",
    )


def _build_word_table(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    spark = texts.sparkSession
    get_encoder = cache_per_worker(
        spark, SubwordEncoder, vocabulary.definition, vocabulary.dtype
    )

    @arrays.releasing
    def add_token_ids(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column("ids", get_encoder().encode_words(batch["word"]))

    return count_words(texts).mapInArrow(
        add_token_ids, "word string, uses long, ids binary"
    )


@arrays.releasing
def _extract_rare_words(frequent_words: Broadcast, batches: Batches) -> Batches:
    for chunk in arrays.split_batches(batches, "text", _TEXT_CHUNK_BYTES):
        words = split_words(chunk["text"])
        is_rare = lookup_word_indices(words.distinct, frequent_words.value["word"]) < 0
        rare_indices = np.flatnonzero(is_rare[words.codes])
        row_indices = np.searchsorted(words.offsets, rare_indices, "right") - 1
        yield (
            chunk.select(DOC_KEY)
            .take(row_indices)
            .append_column(
                "position",
                pa.array(rare_indices - words.offsets[row_indices], pa.int32()),
            )
            .append_column("word", words.distinct.take(words.codes[rare_indices]))
        )


@arrays.releasing
def _compress_texts(batches: Batches) -> Batches:
    compress = zstandard.ZstdCompressor().compress
    for chunk in arrays.split_batches(batches, "text", _TEXT_CHUNK_BYTES):
        texts = map(compress, chunk["text"].cast(pa.binary()).to_pylist())
        yield chunk.select(DOC_KEY).append_column("text", pa.array(texts, pa.binary()))


@arrays.releasing
def _assemble_token_ids(
    frequent_words: Broadcast, dtype: str, batches: Batches
) -> Batches:
    """Merge the token ids of frequent and rare words in document order."""
    decompress = zstandard.ZstdDecompressor().decompress
    decompressed = (
        chunk.set_column(
            len(DOC_KEY), "text", pa.array(map(decompress, chunk["text"].to_pylist()))
        )
        for chunk in arrays.split_batches(batches, "text", _TEXT_CHUNK_BYTES // 3)
    )
    for chunk in arrays.split_batches(decompressed, "text", _TEXT_CHUNK_BYTES):
        words = split_words(chunk["text"].view(pa.string()))
        lookup_indices = lookup_word_indices(
            words.distinct, frequent_words.value["word"]
        )[words.codes]
        rare_ids = chunk["rare_ids"].flatten()
        lookup_indices[lookup_indices < 0] = len(frequent_words.value) + np.arange(
            len(rare_ids)
        )
        ids_per_word = pa.concat_arrays([frequent_words.value["ids"], rare_ids]).take(
            lookup_indices
        )
        ids, bounds = arrays.from_binary_array(ids_per_word, dtype)
        ids = ids.astype("<i4")
        offsets = bounds[words.offsets]
        yield (
            chunk.select(DOC_KEY)
            .append_column("ids", arrays.to_list_array(ids, offsets))
            .append_column("id_bytes", arrays.to_binary_array(ids, offsets))
        )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace each row's `ids` with `decoded`, the detokenized text including special tokens.

    The ids are joined to a lookup table of vocabulary pieces. The broadcast join avoids shuffling
    tokens and keeps each row's pieces contiguous and in order.

    Null and unknown ids are skipped, and a row without ids decodes to an empty string. Other
    columns pass through, except an existing `decoded` column, which is overwritten.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids = sorted(set(tokenizer.get_vocab().values()))
    vocab_table = pa.table(
        {"id": pa.array(ids, pa.int32()), "piece": [*map(tokenizer.id_to_token, ids)]}
    )
    pieces = materialize_to_parquet(
        encoded.sparkSession.createDataFrame(vocab_table).coalesce(1)
    )

    passthrough = (
        F.struct("*").withField("decoded", F.lit(True)).dropFields("ids").alias("row")
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("ids") - 1, F.lit(0)), F.lit(_IDS_PER_ROW)
    )
    offset, slots = F.col("at"), range(_IDS_PER_ROW)
    # Attach the passthrough columns only to each row's first chunk of ids.
    tokens = (
        encoded.select(passthrough, "ids")
        .withColumn("at", F.explode(starts))
        .select(
            F.when(offset == 0, F.col("row")).alias("row"),
            *(F.get("ids", offset + slot).alias(f"id_{slot}") for slot in slots),
        )
    )
    for slot in slots:
        slot_lookup = F.broadcast(pieces).toDF(f"id_{slot}", f"piece_{slot}")
        tokens = tokens.join(slot_lookup, f"id_{slot}", "left")
    joined = tokens.select(
        "row", F.array(*(f"piece_{slot}" for slot in slots)).alias("pieces")
    )
    schema = StructType([joined.schema["row"]]).add("text", "string")
    texts = joined.mapInArrow(partial(_decode_pieces, tokenizer.decoder), schema)
    decoded_row = F.col("row").withField("decoded", F.col("text")).alias("row")
    return texts.select(decoded_row).select("row.*")


def _align_batches_to_rows(batches: Batches) -> Batches:
    """Rebatch the stream so that the pieces of an input row never span two batches."""
    pending = []
    for batch in arrays.coalesce_batches(batches, _ROWS_PER_POOL):
        row_starts = pc.indices_nonzero(batch["row"].is_valid())
        if len(row_starts):
            yield pa.concat_batches([*pending, batch.slice(0, row_starts[-1].as_py())])
            pending = [batch.slice(row_starts[-1].as_py())]
        else:
            pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


@arrays.releasing
def _decode_pieces(decoder: Decoder | None, batches: Batches) -> Batches:
    for batch in _align_batches_to_rows(batches):
        row_starts = np.flatnonzero(arrays.to_numpy(batch["row"].is_valid()))
        pieces = batch["pieces"].flatten()
        null_indices = np.flatnonzero(arrays.to_numpy(pieces.is_null()))
        bounds = np.append(row_starts, len(batch)) * _IDS_PER_ROW
        pieces_per_row = arrays.to_list_array(
            pieces.drop_null(), bounds - null_indices.searchsorted(bounds)
        )
        if decoder is None:
            texts = pc.binary_join(pieces_per_row, " ")
        else:
            texts = pa.array(
                map(decoder.decode, pieces_per_row.to_pylist()), pa.string()
            )
        yield pa.record_batch({"row": batch["row"].take(row_starts), "text": texts})
