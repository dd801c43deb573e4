"""Encode text as token IDs inside a Spark task, using the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID = np.dtype("<u4")

# Bytes of text per encoder call, and the size limit of each task's word-to-token-ID cache.
BLOCK_BYTES = 12 << 20
MEMORY_BYTES = 64 << 20
WORD_BATCH_SIZE = 50
# A character that rarely occurs in text, used to delimit words so that one call can encode a batch of them.
SEPARATOR = "\x01"


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, ID)

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        """Return the token IDs of each UTF-8 text, packed with dtype `ID`."""
        return [self._ids(text).tobytes() for text in texts.to_pylist()]


class WordEncoder(TextEncoder):
    """Caches token IDs per distinct word. The tokenizer must discard whitespace and encode words independently."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._separator = self._ids(SEPARATOR.encode())
        self._forget()

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.binary()), pa.array(
            [], pa.binary()
        )

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        if self._words.nbytes + self._word_ids.nbytes > MEMORY_BYTES:
            self._forget()
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        n_cached = len(self._words)
        # Dictionary indices are assigned in order of first occurrence, so cached words keep their indices.
        dict_encoded = pc.dictionary_encode(
            pa.concat_arrays([self._words, words.flatten().view(pa.binary())])
        )
        self._words = dict_encoded.dictionary
        batch_starts = range(n_cached, len(self._words), WORD_BATCH_SIZE)
        new_word_ids = [
            self._encode_words(self._words.slice(start, WORD_BATCH_SIZE).to_pylist())
            for start in batch_starts
        ]
        self._word_ids = pa.concat_arrays([self._word_ids, *new_word_ids])
        encoded = pa.ListArray.from_arrays(
            words.offsets, self._word_ids.take(dict_encoded.indices[n_cached:])
        )
        return pc.binary_join(encoded, b"").to_pylist()

    def _encode_words(self, words: Sequence[bytes]) -> pa.BinaryArray:
        ids = self._ids(f" {SEPARATOR} ".encode().join(words))
        sep_positions = (
            np.flatnonzero(ids == self._separator).tolist()
            if len(self._separator) == 1
            else []
        )
        if len(sep_positions) != len(words) - 1:
            return pa.array([self._ids(word).tobytes() for word in words], pa.binary())
        packed, itemsize = ids.tobytes(), ID.itemsize
        bounds = pairwise([-1, *sep_positions, len(ids)])
        return pa.array(
            [
                packed[itemsize * (prev_sep + 1) : itemsize * stop]
                for prev_sep, stop in bounds
            ],
            pa.binary(),
        )

    def require_fitting_tokenizer(self) -> None:
        """Raise ValueError if a sample text shows that the token IDs depend on whitespace or context."""
        sample = b" It's  one,\ttwo\r\n\nthree 4 5 . "
        if self.encode(pa.array([sample])) != [self._ids(sample).tobytes()]:
            raise ValueError(
                "this tokenizer's ids depend on white space, so it can't encode word by word"
            )
