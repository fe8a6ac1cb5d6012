"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file."""

import os
import re
from functools import lru_cache
from itertools import batched, chain, pairwise
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from copyproof.llm.arrays import RaggedArray, sizes_to_offsets

END_ID = 0
SLICE_BYTES = 2**22

_MAX_KNOWN_BYTES = 2**24
_WORDS_PER_CALL = 4096


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return ``path``, defaulting to the byte-level vocabulary in ``TOKENIZER_DIR``.

    The file must be accessible from the executors.
    """
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(texts: pa.Array, path: str, end_id: int) -> RaggedArray:
    """Encode each text as 32-bit token ids, appending ``end_id`` but no other special tokens."""
    ids, offsets = _get_encoder(path).encode(texts)
    return RaggedArray(
        np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word, with the same output as full-text encoding.

    A byte-level tokenizer never merges across word boundaries, and most words in a corpus are
    cache hits. Other tokenizers bypass the cache and encode the full texts.
    """

    def __init__(self, path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _preserves_word_boundaries(self._tokenizer)
        self._token_bytes = _token_bytes(self._tokenizer)
        self._ends_word = _build_word_boundary_table(self._tokenizer)
        self._ends_blank = _build_whitespace_suffix_table()
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._by_words:
            encodings = self._tokenizer.encode_batch_fast(
                _decode_strings(texts), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.int32
            )
            return RaggedArray(
                ids, sizes_to_offsets([len(encoding) for encoding in encodings])
            )
        data, offsets = RaggedArray.of_bytes(texts)
        boundaries = self._cuts(data, offsets)
        words = RaggedArray(data, boundaries).to_binary().dictionary_encode()
        cache_rows = self._rows_of(words.dictionary)
        ids, word_offsets = self._known_ids.take(cache_rows[words.indices.to_numpy()])
        return RaggedArray(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of text boundaries and unambiguous word boundaries."""
        byte_pairs = data[1:-1].astype(np.uint16) << 8 | data[2:]
        positions = np.flatnonzero(self._ends_word.take(byte_pairs))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions + 2] = ~self._ends_blank[
            data[positions], data[positions + 1]
        ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _rows_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache row of each distinct word, encoding and caching any misses."""
        if self._known.nbytes > _MAX_KNOWN_BYTES:
            self._forget()
        positions = pc.index_in(self._known, value_set=words).fill_null(-1).to_numpy()
        cache_rows = np.full(len(words), -1)
        cache_rows[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(cache_rows < 0)
        cache_rows[misses] = len(self._known) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_rows

    def _learn(self, words: pa.Array) -> None:
        strings = _decode_strings(words)
        encode_batch = self._tokenizer.encode_batch_fast
        results = (
            encode_batch([chunk], is_pretokenized=True, add_special_tokens=False)
            for chunk in batched(strings, _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in results), np.int32
        )
        byte_ends = np.cumsum([len(string.encode()) for string in strings])
        token_ends = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), byte_ends
        )
        cached_ids, cached_offsets = self._known_ids
        self._known = pa.concat_arrays([self._known, words])
        self._known_ids = RaggedArray(
            np.append(cached_ids, ids),
            np.append(cached_offsets, len(cached_ids) + token_ends),
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._known_ids = RaggedArray(np.empty(0, np.int32), np.zeros(1, np.int64))


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _CachingEncoder:
    return _CachingEncoder(path)


def _decode_strings(strings: pa.Array) -> list[str]:
    return [
        raw.decode(errors="replace")
        for raw in strings.cast(pa.large_binary()).to_pylist()
    ]


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or re.search(r"\s", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes


def _build_word_boundary_table(tokenizer: Tokenizer) -> np.ndarray:
    """Flag byte pairs that end in a space, a newline, or punctuation following a letter."""
    table = np.zeros((256, 256), bool)
    table[:, list(b" \n")] = True
    table[np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        for pair in pairwise(token.content.encode()):
            table[pair] = False
    return table


def _build_whitespace_suffix_table() -> np.ndarray:
    """Flag byte pairs that could end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    table[:, : ord(" ") + 1] = True
    for char in filter(str.isspace, map(chr, range(0x80, 0x3001))):
        table[tuple(char.encode()[-2:])] = True
    return table
