"""Token ids of many texts with public tokenizer files.

Byte-pair encoding works word by word, and running text repeats its words, so
`encode` finds the distinct words of a slice with numpy, has the tokenizer
encode only those it has not met lately, and gathers the ids of the whole text
from them. The ids are the ones the tokenizer gives for the whole text; texts
outside the range in which words can be told apart that way go to the
tokenizer as they are.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

from starmart.llm import textarrays as ta

# Words kept with their ids in one worker process. The worker stays, and holds them, while later stages run.
CACHED_WORDS = 200_000
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Code points below this limit have had the same letters, numbers and cases in all Unicode versions in use.
_SETTLED = 0x0530
_TYPOGRAPHY = (0x2010, 0x2050)


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` JSON file, fast if it splits lower-case text into words."""

    def __init__(self, path: str):
        # A task has one core, and every thread of the tokenizer would keep memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        spec = json.loads(self.tokenizer.to_str())
        steps = [s.get("type") for s in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern", {})
        self.by_word = (
            steps == ["NFC", "Replace", "Lowercase"]
            and splits == {"Regex": _WORD_PATTERN}
            and spec["model"].get("end_of_word_suffix") == "</w>"
        )
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # For words that are in lower case and split already; both share one vocabulary.
        self.spelling = Tokenizer(self.tokenizer.model)
        self.spelling.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known = np.zeros(0, np.uint64)  # sorted hashes of the words met lately
        self.entry = np.zeros(0, np.int64)  # their places in `starts` and `again`
        self.starts = np.zeros(1, np.int64)
        self.again = np.zeros(0, bool)  # whether a later slice had the word too
        self.ids = np.zeros(0, np.uint32)

    def _forget(self) -> None:
        """Keep only words that came again since they were learnt or last kept; none if those alone are too many."""
        keep = self.again[self.entry]
        keep &= 2 * keep.sum() <= CACHED_WORDS
        self.ids, ends = self._ids_of(self.entry[keep])
        self.known, self.entry = self.known[keep], np.arange(len(ends))
        self.starts, self.again = np.concatenate([[0], ends]), np.zeros(len(ends), bool)

    def _ids_of(self, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of known words, one word after another, and where each one's end."""
        size = self.starts[entry + 1] - self.starts[entry]
        ends = np.cumsum(size)
        take = np.arange(ends[-1] if len(size) else 0) + np.repeat(self.starts[entry] - (ends - size), size)
        return self.ids[take], ends

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array and the bounds of each text's ids (null: none)."""
        ids, sizes = [], []
        for a, b in ta.slices(texts):
            part = [t or "" for t in texts[a:b]]
            found, counts = self._encode_slice(part)
            ids.append(found)
            sizes.append(counts)
        bounds = np.zeros(len(texts) + 1, np.int64)
        if sizes:
            np.cumsum(np.concatenate(sizes), out=bounds[1:])
        return (np.concatenate(ids) if ids else np.zeros(0, np.uint32)), bounds

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_slice(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word:
            found = self._whole(texts)
            return np.concatenate(found), np.array([len(x) for x in found])
        settled = [unicodedata.normalize("NFC", t) for t in texts]
        codes, starts = ta.code_points(settled)
        odd = (codes >= _SETTLED) & ~((codes >= _TYPOGRAPHY[0]) & (codes < _TYPOGRAPHY[1]))
        apart = np.unique(np.searchsorted(starts, np.flatnonzero(odd), "right") - 1) if odd.any() else []
        for i in apart:
            settled[i] = ""
        # The tokenizer lower-cases letter by letter; str.lower() would give a capital sigma that ends a word its final form.
        ids, counts = self._by_words([t.replace("Σ", "σ").lower() for t in settled])
        if not len(apart):
            return ids, counts
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for i, found in zip(apart, self._whole([texts[i] for i in apart]), strict=True):
            parts[i] = found
        return np.concatenate(parts), np.array([len(x) for x in parts])

    def _by_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codes, text_starts = ta.code_points(texts)
        starts, ends = _split_words(codes)
        distinct, where, back = np.unique(ta.span_hashes(codes, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        place = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[place] != distinct
        new |= place == len(self.known)
        self.again[self.entry[place[~new]]] = True
        if new.any():
            joined, at = "\n".join(texts), where[new]
            self._learn([joined[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            first = len(self.starts) - 1 - int(new.sum())
            self.entry = np.insert(self.entry, place[new], np.arange(first, len(self.starts) - 1))
            self.known = np.insert(self.known, place[new], distinct[new])
        ids, ends_at = self._ids_of(self.entry[np.searchsorted(self.known, distinct)][back])
        per_text = np.diff(np.concatenate([[0], ends_at])[np.searchsorted(starts, text_starts)])
        return ids, per_text

    def _learn(self, spelled: list[str]) -> None:
        """Add the ids of new words, encoded many to a text and told apart by the ids that end a word."""
        texts = [" ".join(spelled[i : i + 1000]) for i in range(0, len(spelled), 1000)]
        found = self.spelling.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
        self.starts = np.concatenate([self.starts, self.starts[-1] + 1 + np.flatnonzero(self.ends_word[ids])])
        self.again = np.append(self.again, np.zeros(len(spelled), bool))
        self.ids = np.concatenate([self.ids, ids])


def _split_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the words: letter runs, single digits, runs of other signs, and endings such as 's or 'll."""
    kind = ta.code_classes()[codes]
    kind = np.where(kind == ta.MARK, ta.OTHER, kind)
    begins = np.ones(len(codes), bool)
    begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == ta.NUMBER)
    # An apostrophe that is a run of its own takes a following s, t, m, d, re, ve or ll with it.
    mark = np.flatnonzero((codes[:-1] == ord("'")) & begins[:-1] & (kind[1:] == ta.LETTER))
    one, two = codes[mark + 1], codes[np.minimum(mark + 2, len(codes) - 1)]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    for which, size in ((short, 1), (long & ~short, 2)):
        at = mark[which]
        begins[at + 1] = False
        after = at + 1 + size
        begins[after] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(codes))
    real = kind[starts] != ta.SPACE
    return starts[real], ends[real]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once in each process."""
    return WordTokenizer(path)
