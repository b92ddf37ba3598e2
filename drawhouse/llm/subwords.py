"""Encode words as subword token ids using a published byte-level BPE vocabulary."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from drawhouse.llm.arrays import TokenizedTexts, concat_ranges

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Matches a word with its leading space. BPE merging is quadratic, so very long words are split.
_PRETOKEN_PATTERN = " ?[^ ]{1,48}"


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read a tiktoken rank file, defaulting to the multilingual one in `TOKENIZER_DIR`."""
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    entries = map(bytes.split, vocab_path.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def eos_token_id(vocabulary: dict[bytes, int]) -> int:
    """Return the EOS token id: the first id after the vocabulary, also used as the BOS token."""
    return max(vocabulary.values()) + 1


class SubwordEncoder:
    """Encodes each distinct word of a batch once. Instantiate it inside the task that uses it."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self._end = eos_token_id(vocabulary)
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKEN_PATTERN,
            mergeable_ranks=vocabulary,
            special_tokens={},
        )
        self._opens_word = np.zeros(self._end, bool)
        self._opens_word[
            [rank for token, rank in vocabulary.items() if token[:1] == b" "]
        ] = True

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `words` and the token count of each word."""
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        text = b" ".join([b"", *word_bytes]).decode(errors="replace")
        ids = np.array(self._encoding.encode_ordinary(text), np.int32)
        return ids, np.diff(np.flatnonzero(self._opens_word[ids]), append=len(ids))

    def encode(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts, with EOS after each text."""
        ids, sizes = self.spell(words.spellings)
        starts = np.cumsum(sizes) - sizes
        token_counts = sizes[words.indices]
        text_offsets = np.concatenate([[0], np.cumsum(token_counts)])[words.offsets]
        token_stream = ids[concat_ranges(starts[words.indices], token_counts)]
        return (
            np.insert(token_stream, text_offsets[1:], self._end),
            np.diff(text_offsets) + 1,
        )
