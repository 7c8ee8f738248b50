"""Subword tokenization with a pretrained tokenizer file, cached per distinct word."""

import base64
import os
from abc import ABC, abstractmethod
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from quotemill.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    to_binary_array,
    to_numpy,
)
from quotemill.llm.words import WordCache, Words

_WORDS_PER_CALL = 200

# Pre-tokenization regex for the byte-level BPE vocabularies in tiktoken rank files.
_RANK_FILE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"


class Vocabulary(NamedTuple):
    """A serialized tokenizer definition and its vocabulary size."""

    definition: str
    size: int

    @property
    def dtype(self) -> str:
        """The smaller of uint16 and uint32 that fits every token id plus one extra id."""
        return "<u2" if self.size < 1 << 16 else "<u4"


def read_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer, which must discard whitespace so words can be encoded independently."""
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    first_ids, second_ids, combined_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in ("a", "b", " a \n\tb ")
    )
    if first_ids + second_ids != combined_ids:
        raise ValueError(
            f"{path} encodes white space, so its words cannot be encoded one by one."
        )
    vocab_size = max(tokenizer.get_vocab().values()) + 1
    return Vocabulary(tokenizer.to_str(), vocab_size)


def read_rank_file(path: str) -> Vocabulary:
    """Load a byte-level vocabulary in tiktoken's format."""
    definition = Path(path).read_text(encoding="ascii")
    return Vocabulary(definition, len(definition.splitlines()))


class WordEncoder(ABC):
    """Base class for worker-side text encoders that cache token ids per word."""

    def __init__(self, dtype: str):
        self._dtype = dtype
        self._cache = WordCache(self.encode_words)

    @abstractmethod
    def encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Return each word's token ids, packed as bytes."""

    def encode_texts(self, words: Words, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with `end_id` after each text, and the text offsets."""
        ids, word_offsets = from_binary_array(
            self._cache(words.distinct).take(words.codes), self._dtype
        )
        offsets = word_offsets[words.offsets]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class SubwordEncoder(WordEncoder):
    """Produces the same token ids as the tokenizer loaded by `read_vocabulary`."""

    def __init__(self, definition: str, dtype: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        # Words never contain a newline, so it is a safe delimiter when batching them in one call.
        self._tokenizer.add_special_tokens(["\n"])
        self._separator = self._tokenizer.token_to_id("\n")
        super().__init__(dtype)

    def encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Return each word's token ids, packed as bytes."""
        id_chunks = [np.zeros(0, np.uint32)]
        for batch in batched(to_numpy(words.cast(pa.binary())), _WORDS_PER_CALL):
            lines = b"\n".join([*batch, b""]).decode(errors="replace")
            (encoding,) = self._tokenizer.encode_batch_fast(
                [lines], add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(id_chunks)
        ends = np.flatnonzero(ids == self._separator) - np.arange(len(words))
        return to_binary_array(
            ids[ids != self._separator].astype(self._dtype), np.append(0, ends)
        )


class RankFileEncoder(WordEncoder):
    """Losslessly encodes each word, prefixed with a space, using a byte-level vocabulary."""

    def __init__(self, definition: str, dtype: str):
        lines = map(str.split, definition.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=_RANK_FILE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        super().__init__(dtype)

    def encode_words(self, words: pa.Array) -> pa.BinaryArray:
        encode = self._encoding.encode_ordinary
        word_bytes = to_numpy(words.cast(pa.binary()))
        ids_per_word = [
            encode(" " + word.decode(errors="replace")) for word in word_bytes
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_word), self._dtype)
        return to_binary_array(ids, lengths_to_offsets([*map(len, ids_per_word)]))
