"""Token counts by merging byte pairs of many words at once.

Texts are cut into the same pre-tokens as the tokenizer does. The distinct
pre-tokens of a batch lie end to end in one array of symbols. In every round
each pre-token merges its own lowest-ranked pair, wherever it occurs, all
pre-tokens together; those without a mergeable pair leave. The symbols that
survive are its tokens. Counts are remembered, so a word is merged about once
per task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# How a byte-level tokenizer of this family splits text before merging.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CACHED_WORDS = 600_000


def tokenizer_bytes(file: str, folder: str | None = None) -> bytes:
    """The tokenizer's file; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as f:
        return f.read()


def tokenizer_text(file: str, folder: str | None = None) -> str:
    """The tokenizer's definition; ``folder`` defaults to $TOKENIZER_DIR."""
    return tokenizer_bytes(file, folder).decode("utf-8")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from 256 on, in ascending order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


@dataclass
class Merges:
    """Mergeable pairs of symbols, sorted by pair, with rank and result."""

    first: np.ndarray  # symbol of each byte
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, definition: dict) -> Merges:
        vocab = definition["model"]["vocab"]
        rules = [m.split(" ") if isinstance(m, str) else m for m in definition["model"]["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in rules], np.int64)
        order = np.argsort(pairs, kind="stable")
        return cls(
            np.array([vocab[c] for c in _byte_letters()], np.int64),
            pairs[order],
            order,
            np.array([vocab[a + b] for a, b in rules], np.int64)[order],
        )

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word."""
        lengths = np.array([len(w) for w in words], np.int64)
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        counts = lengths.copy()
        none = len(self.pairs)
        while len(symbols) > 1:
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), none - 1)
            known = (self.pairs[at] == pair) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self.ranks[at], none), none)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            hit = (rank == lowest) & (rank < none)
            # Of overlapping pairs, as in "aaa", every second one merges.
            place = np.arange(len(hit))
            run = place - np.maximum.accumulate(np.where(hit, -1, place))
            left = np.flatnonzero(hit & (run % 2 == 1))
            if hit[0]:  # a run from the very first symbol counts from there
                head = int(np.argmin(hit)) if not hit.all() else len(hit)
                left = np.concatenate([np.arange(0, head, 2), left[left >= head]])
            if not len(left):
                break
            symbols[left] = self.merged[at[left]]
            np.subtract.at(counts, owner[left], 1)
            keep = lowest < none
            keep[left + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts


class _Places(dict):
    """Numbers words in the order in which they are first asked for."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(" " + word)
        place = self[word] = len(self)
        return place

    def take_new(self) -> list[str]:
        new, self.new = self.new, []
        return new


class WordValues:
    """Values of the words of whole texts, each distinct word worked out once.

    A space before anything but white space always starts a pre-token, so the
    stretches between such spaces can be measured on their own. ``measure``
    takes stretches and gives their values; ``special`` holds the values of
    special strings. ``measure_words`` may stand in for ``measure`` where every
    stretch starts with such a space, so that they can be joined; the starts of
    texts can begin with any white space and always go through ``measure``.
    """

    _SPLIT = re.compile(r" (?=\S)")

    def __init__(
        self,
        measure: Callable[[list[str]], list],
        special: dict[str, object],
        measure_words: Callable[[list[str]], list] | None = None,
    ):
        self.measure = measure
        self.measure_words = measure_words or measure
        self.special = special
        names = sorted(special, key=len, reverse=True)
        self.pattern = re.compile(f"({'|'.join(map(re.escape, names))})")
        self.places = _Places()  # of stretches, without their space
        self.values: list = []  # by place

    def of(self, texts: list[str]) -> Iterator[list]:
        """The values of each text's stretches, in order."""
        for at in range(0, len(texts), 256):
            if len(self.places) > CACHED_WORDS:
                self.places, self.values = _Places(), []
            cut = [
                [(first, list(map(self.places.__getitem__, rest))) for first, *rest in self._cut(t)]
                for t in texts[at : at + 256]
            ]
            self.values += self.measure_words(self.places.take_new())
            # A text starts without a space, and so does what follows a special string.
            heads = iter(self.measure([first for parts in cut for first, _ in parts]))
            for parts in cut:
                values = []
                for first, rest in parts:
                    value = next(heads)
                    values.append(self.special.get(first, value))
                    values.extend(map(self.values.__getitem__, rest))
                yield values

    def _cut(self, text: str) -> list[list[str]]:
        parts = [text]
        if any(name in text for name in self.special):
            parts = [p for p in self.pattern.split(text) if p]
        return [[p] if p in self.special else self._SPLIT.split(p) for p in parts]


def special_ids(definition: dict) -> dict[str, int]:
    """Special strings that stand for one token each inside a text, with its id."""
    return {t["content"]: t["id"] for t in definition["added_tokens"]}


def token_counter(definition: dict) -> WordValues:
    """Counts tokens by merging pairs."""
    merges = Merges.of(definition)

    def measure(stretches: list[str]) -> list[int]:
        pieces = [PRE_TOKEN.findall(s) for s in stretches]
        counts = merges.count([p.encode("utf-8", "replace") for found in pieces for p in found])
        ends = np.cumsum([0, *map(len, pieces)])
        return np.diff(np.append(0, np.cumsum(counts))[ends]).tolist()

    return WordValues(measure, dict.fromkeys(special_ids(definition), 1))


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of each whole text; ``tokenizer`` is a byte-level BPE definition.

    Special strings inside a text are one token each, as the tokenizer reads
    them by default; none are added. Null and empty texts have no tokens.
    """
    definition = json.loads(tokenizer)

    @pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(definition)
        for texts in batches:
            counts = map(sum, counter.of([t or "" for t in texts]))
            yield pd.Series(list(counts), dtype="int64")

    return count(text)
