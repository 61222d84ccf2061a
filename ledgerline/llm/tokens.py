"""Token ids of whole texts, with the ids of each word looked up once."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache


class _Lookup(dict):
    """A dictionary that computes what it lacks."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self._compute(key)
        return value


def _packed(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space.

    Such a tokenizer treats every word between spaces alone, so the ids of
    words and of their parts are kept for reuse. ``most`` bounds the words
    kept; beyond it the memory is emptied and filled again.
    """

    def __init__(self, path: str, most: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._t = Tokenizer.from_file(path)
        self._special = [t.content for t in self._t.get_added_tokens_decoder().values()]
        self._most = most
        model = self._t.model
        self._parts = _Lookup(lambda part: _packed([t.id for t in model.tokenize(part)]))
        self._words = _Lookup(self._word)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self._special):
            return _packed(self._t.encode(text, add_special_tokens=False).ids)
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        ids = b"".join(map(self._words.__getitem__, words))
        if len(self._words) > self._most:
            self._words.clear()
            self._parts.clear()
        return ids

    def _word(self, word: str) -> bytes:
        parts = self._t.pre_tokenizer.pre_tokenize_str(self._t.normalizer.normalize_str(word))
        return b"".join([self._parts[part] for part, _ in parts])


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each file and worker process, kept between tasks."""
    return WordTokenizer(path)
