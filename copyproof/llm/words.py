"""Split a batch of texts into words on ASCII whitespace."""

import numpy as np
import pyarrow as pa

from copyproof.llm.arrays import RaggedArray, sizes_to_offsets


class Words:
    """Word spans for a batch of texts.

    ``starts`` and ``ends`` are byte offsets. ``offsets[i]`` is the index of text i's first word.
    """

    def __init__(self, texts: RaggedArray) -> None:
        self._data, text_offsets = texts
        self._visible = (self._data != 0x20) & (
            (self._data < 0x09) | (self._data > 0x0D)
        )
        continues_word = np.zeros(len(self._data) + 1, bool)
        continues_word[1:-1] = self._visible[1:] & self._visible[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(self._visible & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._visible & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)

    def encoded(self) -> pa.DictionaryArray:
        """Return all words in order as a dictionary-encoded array."""
        words = RaggedArray(
            self._data[self._visible], sizes_to_offsets(self.ends - self.starts)
        )
        return words.to_binary().dictionary_encode()
