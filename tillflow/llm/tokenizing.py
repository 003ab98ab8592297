"""Batch tokenization with a word-level cache, so each distinct word is tokenized only once."""

import json
import os
from collections.abc import Callable
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from tillflow.llm.workers import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    kept_by_worker,
)

# Storage format of token ids in binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Split regex of a public tokenizer. Like the byte-level regex, it splits letters from non-letters.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_UNICODE_WHITESPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 256
_WORD_END = "\0"


class Tokens(NamedTuple):
    """Concatenated token ids of several texts. Text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    def ended_with(self, end_id: int) -> "Tokens":
        """Return a copy with ``end_id`` appended to each text."""
        ids = np.insert(self.ids, self.bounds[1:], end_id)
        return Tokens(ids, self.bounds + np.arange(len(self.bounds)))


class WordwiseEncoder:
    """Encodes texts word by word, caching the token ids of at most ``capacity`` words.

    A word starts at one of the ``separators``: a whitespace separator after non-whitespace, or any
    separator after a letter from a to z. The caller must ensure that tokenization never depends on
    context across these boundaries. With no separators, texts are encoded whole.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        separators: bytes,
        capacity: int = 500_000,
    ):
        self._encode_words = encode_words
        self._separators = separators
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> Tokens:
        """Return the token ids of ``texts``, which must not contain nulls."""
        data, text_offsets = _get_bytes_and_offsets(texts)
        word_offsets = _find_word_boundaries(data, text_offsets, self._separators)
        ids = self._look_up(to_binary_array(data, word_offsets))
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return Tokens(ids.values.to_numpy(), token_offsets.astype(np.int64))

    def _look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        # Build the hash table on the small batch and probe with the large cache to minimize memory.
        matches = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = dict_encoded.dictionary.take(misses)
        texts = new_words.cast(pa.string()).to_numpy(zero_copy_only=False)
        new_ids = (
            self._encode_words(texts[start : start + _WORDS_PER_CALL].tolist())
            for start in range(0, len(texts), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *new_ids])
        counts = np.pad(self._uses, (0, len(new_words)))
        counts[cache_indices] += np.bincount(dict_encoded.indices.to_numpy())
        self._remember(pa.concat_arrays([self._words, new_words]), ids, counts)
        return ids.take(cache_indices).take(dict_encoded.indices)

    def _remember(
        self, words: pa.BinaryArray, ids: pa.ListArray, counts: np.ndarray
    ) -> None:
        if (
            len(words) > self._capacity
            or words.nbytes > self._capacity * _MAX_CACHED_WORD_LENGTH
        ):
            cacheable = np.flatnonzero(
                np.diff(_get_bytes_and_offsets(words)[1]) <= _MAX_CACHED_WORD_LENGTH
            )
            retained = cacheable[
                np.argsort(-counts[cacheable])[: self._capacity * 2 // 3]
            ]
            words = words.take(retained)
            ids = ids.take(retained)
            counts = counts[retained]
        self._words, self._ids, self._uses = words, ids, counts


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a vocabulary file. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@kept_by_worker
def json_encoder(definition: bytes) -> WordwiseEncoder:
    """Return this worker's cached encoder for the contents of a ``tokenizers`` JSON file.

    The encoder adds no special tokens and treats any that appear in the input as ordinary text.
    """

    def load_tokenizer() -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    # Encoding one string of words delimited by an added token is faster than encoding each word.
    # The fallback tokenizer is loaded lazily, only if a word contains the delimiter.
    delimited_tokenizer = load_tokenizer()
    get_fallback_tokenizer = cache(load_tokenizer)
    delimited_tokenizer.add_tokens([AddedToken(_WORD_END, normalized=False)])

    def encode_words(words: list[str]) -> pa.ListArray:
        [encoding] = delimited_tokenizer.encode_batch_fast(
            [_WORD_END.join([*words, ""])], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        word_ends = np.flatnonzero(ids == delimited_tokenizer.token_to_id(_WORD_END))
        if len(word_ends) == len(words):
            return to_list_array(
                np.delete(ids, word_ends),
                lengths_to_offsets(np.diff(word_ends, prepend=-1) - 1),
            )
        word_encodings = get_fallback_tokenizer().encode_batch_fast(
            words, add_special_tokens=False
        )
        return pa.array([word.ids for word in word_encodings], pa.list_(pa.int32()))

    return WordwiseEncoder(
        encode_words,
        b" \n.," if _supports_wordwise_encoding(delimited_tokenizer) else b"",
    )


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Check that a step splits on whitespace and punctuation, and no step crosses those splits."""
    steps = []
    for component in (tokenizer.normalizer, tokenizer.pre_tokenizer):
        if component is not None:
            step = json.loads(component.__getstate__())
            steps += step.get("normalizers") or step.get("pretokenizers") or [step]

    def is_word_local(step: dict) -> bool:
        if step["type"] == "Split":
            return (
                step["pattern"].get("Regex") == _WORD_PATTERN
                and step["behavior"] == "Removed"
            )
        if step["type"] == "Replace":
            return step["pattern"].get("Regex") == r"\s+" and step["content"] == " "
        if step["type"] == "ByteLevel":
            return not step["add_prefix_space"]
        return step["type"] in ("NFC", "NFD", "Lowercase")

    has_split_step = any(
        step["type"] == "Split" or step.get("use_regex") for step in steps
    )
    return has_split_step and all(map(is_word_local, steps))


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, separators: bytes
) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_boundary[2:-1] |= data[2:] == separator
    candidates = np.flatnonzero(is_boundary)
    prev_bytes = data.take(candidates - 1)
    ambiguous = candidates[(prev_bytes < ord("a")) | (prev_bytes > ord("z"))]
    prev_bytes = data.take(ambiguous - 1)
    after_unicode_space = (prev_bytes >= 0x80) & np.isin(
        data.take(ambiguous - 2), _UNICODE_WHITESPACE_BYTES
    )
    is_boundary[ambiguous] = (
        (data.take(ambiguous) <= ord(" "))
        & (prev_bytes > ord(" "))
        & ~after_unicode_space
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
