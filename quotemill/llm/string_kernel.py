"""Gap-weighted subsequence kernel over sentences represented as sets of words.

A word's features are its three-character subsequences, including start and end boundary markers.
Each skipped character multiplies a subsequence's weight by `DECAY`, so inserted characters weaken
a match without breaking it. The word kernel is a power of the cosine similarity of the features,
and the sentence kernel is the sum of the word kernel over all word pairs.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm import arrays
from quotemill.llm.words import split_words

DECAY = 0.7
MAX_SKIPPED = 2
DEGREE = 3

# Sentences with more words than this are split.
_SENTENCE_WORDS = 16
_MIN_SPACED_LETTERS = 3
# The word index, subsequence hash and gap are packed into one 32-bit key.
_WORD_BITS, _HASH_BITS, _GAP_BITS = 10, 20, 2


class Sentences(NamedTuple):
    """Dictionary-encoded sentences.

    The distinct words of sentence `i` are `words[codes[offsets[i]:offsets[i + 1]]]`.
    """

    words: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray


def _normalize_words(words: pa.Array) -> pa.Array:
    lowered = pc.utf8_lower(words)
    has_non_letters = pc.invert(pc.utf8_is_alpha(lowered))
    stripped = pc.replace_substring_regex(lowered.filter(has_non_letters), r"\PL+", "")
    return pc.replace_with_mask(lowered, has_non_letters, stripped)


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences, normalizing words to lowercase letters only.

    A run of space-separated letters, such as "a b c", is also added as a single word.
    """
    raw = split_words(texts)
    normalized = _normalize_words(raw.distinct)
    is_text_start = np.zeros(len(raw.codes), bool)
    is_text_start[raw.offsets[:-1][np.diff(raw.offsets) > 0]] = True
    data, byte_offsets = arrays.from_binary_array(raw.distinct)
    is_sentence_end = np.isin(data[byte_offsets[1:] - 1], [*b".!?"])
    starts = np.flatnonzero(is_text_start | np.roll(is_sentence_end[raw.codes], 1))
    is_sentence_start = (
        arrays.ranges(0, np.diff(starts, append=len(raw.codes))) % _SENTENCE_WORDS == 0
    )
    sentence_cumsum = arrays.lengths_to_offsets(is_sentence_start)

    letter_indices = np.flatnonzero(
        (arrays.to_numpy(pc.utf8_length(normalized)) == 1)[raw.codes]
    )
    runs = np.flatnonzero(
        arrays.run_start_mask(letter_indices - np.arange(len(letter_indices)))
        | is_text_start[letter_indices]
    )
    lengths = np.diff(runs, append=len(letter_indices))
    runs = letter_indices[runs[lengths >= _MIN_SPACED_LETTERS]]
    lengths = lengths[lengths >= _MIN_SPACED_LETTERS]
    spaced_words = normalized.take(raw.codes[arrays.ranges(runs, lengths)])
    spaced_words = pc.binary_join(
        arrays.to_list_array(spaced_words, arrays.lengths_to_offsets(lengths)), ""
    )

    words = pa.concat_arrays([normalized, spaced_words]).dictionary_encode()
    word_ids = arrays.to_numpy(words.indices)
    codes = np.concatenate([word_ids[raw.codes], word_ids[len(normalized) :]])
    pairs = np.sort(
        (np.concatenate([sentence_cumsum[1:], sentence_cumsum[runs + 1]]) - 1) << 32
        | codes
    )
    pairs = pairs[arrays.run_start_mask(pairs)]
    offsets = arrays.lengths_to_offsets(np.bincount(pairs >> 32))
    return Sentences(
        words.dictionary, pairs & 0xFFFFFFFF, offsets, sentence_cumsum[raw.offsets]
    )


def _subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized sparse feature vectors as (word indices, feature hashes, values)."""
    padded_text = "".join([f"<{word}>" for word in words]) + " " * (MAX_SKIPPED + 2)
    char_hashes = np.frombuffer(padded_text.encode("utf-32-le"), "<u4") * np.uint32(
        0x9E3779B1
    )
    char_hashes ^= char_hashes >> 15
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word_ids = np.repeat(np.arange(len(words), dtype=np.uint32), lengths) << (
        32 - _WORD_BITS
    )
    remaining_chars = np.repeat(lengths, lengths) - arrays.ranges(0, lengths)

    keys = []
    for gap in range(MAX_SKIPPED + 1):
        starts = np.flatnonzero(remaining_chars > gap + 2)
        endpoint_hashes = (
            char_hashes[starts] * 0x85EBCA6B
            + char_hashes[starts + gap + 2] * 0xC2B2AE35
        )
        for middle in range(1, gap + 2):
            hashes = (endpoint_hashes + char_hashes[starts + middle] * 0x27D4EB2F) >> (
                32 - _HASH_BITS
            )
            keys.append(word_ids[starts] | hashes << _GAP_BITS | gap)
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(arrays.run_start_mask(keys >> _GAP_BITS))
    weights = (DECAY ** np.arange(1 << _GAP_BITS)).take(keys & (1 << _GAP_BITS) - 1)
    values = np.add.reduceat(weights, run_starts)
    word_ids, hashes = np.divmod(
        keys[run_starts].astype(np.int64) >> _GAP_BITS, 1 << _HASH_BITS
    )
    return (
        word_ids,
        hashes,
        values / np.sqrt(np.bincount(word_ids, values**2))[word_ids],
    )


class Landmarks:
    """An inverted subsequence index of up to 1,024 landmark words to compare other words with."""

    def __init__(self, words: Sequence[str]):
        if len(words) > 1 << _WORD_BITS:
            raise ValueError(f"There can be at most {1 << _WORD_BITS} landmarks.")
        self.words = words
        word_ids, hashes, values = _subsequence_features(words)
        order = np.argsort(hashes, kind="stable")
        self._numbers = word_ids[order]
        self._values = values[order]
        counts = np.bincount(hashes, minlength=1 << _HASH_BITS)
        self._starts = arrays.lengths_to_offsets(counts).astype(np.int32)

    def _kernel_rows(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        n_landmarks = len(self.words)
        for offset in range(0, max(1, len(words)), 256):
            batch = words[offset : offset + 256]
            word_ids, hashes, values = _subsequence_features(batch)
            starts = self._starts[hashes]
            counts = self._starts[hashes + 1] - starts
            postings = arrays.ranges(starts, counts)
            flat_indices = (
                np.repeat(word_ids * n_landmarks, counts) + self._numbers[postings]
            )
            products = np.repeat(values, counts) * self._values[postings]
            cosines = np.bincount(
                flat_indices, products, len(batch) * n_landmarks
            ).astype(np.float32)
            yield np.prod([cosines] * DEGREE, axis=0).reshape(len(batch), n_landmarks)

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between `words` and the landmarks."""
        return np.vstack([*self._kernel_rows(words)])

    def weighted_sums(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Compute `kernel(words) @ weights` without materializing the full matrix."""
        return np.concatenate([rows @ weights for rows in self._kernel_rows(words)])

    def whitening(self) -> np.ndarray:
        """Return the Nystroem whitening matrix.

        Multiplying kernel rows by it gives features whose inner products approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(float)
        )
        return (eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-4))).astype(
            np.float32
        )
