"""Wrapper around `tokenizers` for encoding whole texts, with a fast path for batches of words."""

import os
import re
from functools import cached_property
from itertools import batched, chain

import numpy as np
from tokenizers import Tokenizer

from cardsift.llm import arrays

_SEPARATOR = " ~ "
_PLAIN_WORD = re.compile(r"([A-Za-z]+)([.,]?)")
_PROBES = ["Qzxjkv", "the.", "And,", "a", "U."]


class Encoder:
    """Tokenizer wrapper that encodes without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._separator, *punctuation_ids = self._encode([_SEPARATOR, "", ".", ","])
        self._marks = dict(zip(["", ".", ","], punctuation_ids))

    @cached_property
    def _has_shortcut(self) -> bool:
        """Whether preprocessing only lowercases plain words and splits off trailing punctuation."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if any(re.fullmatch("[A-Za-z.,]+", token) for token in added_tokens):
            return False
        return self._encode(_PROBES) == [*map(self._plain, _PROBES)]

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return the flattened token ids and per-text offsets."""
        ids, sizes = _flatten_with_lengths(self._encode(texts))
        return ids, arrays.sizes_to_offsets(sizes)

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-word counts. The tokenizer must drop whitespace."""
        encoded = (
            [*map(self._plain, words)] if self._has_shortcut else [None] * len(words)
        )
        for indices in batched(
            [i for i, ids in enumerate(encoded) if ids is None], 128
        ):
            for i, ids in zip(indices, self._together([words[i] for i in indices])):
                encoded[i] = ids
        return _flatten_with_lengths(encoded)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            e.ids
            for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _plain(self, word: str) -> list[int] | None:
        if match := _PLAIN_WORD.fullmatch(word):
            return [t.id for t in self._model.tokenize(match[1].lower())] + self._marks[
                match[2]
            ]
        return None

    def _together(self, words: list[str]) -> list[list[int]]:
        """Encode words as one string for speed, or individually if separators are ambiguous."""
        [ids] = self._encode([_SEPARATOR.join([*words, ""])])
        ends = np.flatnonzero(np.isin(ids, self._separator)).tolist()
        if len(self._separator) != 1 or len(ends) != len(words):
            return self._encode(words)
        return [ids[prev_end + 1 : end] for prev_end, end in zip([-1, *ends], ends)]


def _flatten_with_lengths(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), np.int32), np.fromiter(
        map(len, lists), np.int64
    )
