"""Token ids of lower-case word vocabularies, whose last piece of a word carries an end mark.

White space never joins a token, so the words of many texts are listed once and
only the different ones are encoded, all of them together.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

END = b"\n"  # stands for the end mark; no word holds this byte
CACHE_WORDS = 600_000
AT_ONCE = 32_000_000  # bytes of text whose words are listed together
PLAIN = "^[!-~¡-¬®-ɏ]*$"  # words of characters that Unicode normalisation leaves alone


def default_tokenizer() -> str:
    """The tokenizer file used when none is given, from the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokens(dict):
    """Encodes texts.  As a dict it holds the ids of words that need normalisation, emptied when it grows too large."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["end_of_word_suffix"] != "</w>" or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path}: not a lower-case vocabulary with word ends")
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        chars = {chr(b): b for b in plain}
        chars |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        special = [t["content"] for t in spec["added_tokens"]]
        tokens = {t: (bytes(chars[c] for c in t.removesuffix("</w>")), i) for t, i in model["vocab"].items() if t not in special}
        ranks = {piece + END * t.endswith("</w>"): i for t, (piece, i) in tokens.items() if END not in piece}
        self.size = 1 + max(*model["vocab"].values(), *(t["id"] for t in spec["added_tokens"]))
        self.type = np.dtype("<u2" if self.size < 1 << 16 else "<u4")
        self.gap = self.size + 1  # stands between words
        ranks |= {END: self.size, b" " + END: self.gap}
        self.marks = tuple(special)
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| ")
        self.ranked = tiktoken.Encoding("words", pat_str=r"[^\n]*\n", mergeable_ranks=ranks, special_tokens={})
        self.library = Tokenizer.from_file(path)

    def __missing__(self, word: str) -> np.ndarray:
        if len(self) >= CACHE_WORDS:
            self.clear()
        found = np.array(self.library.encode(word, add_special_tokens=False).ids, self.type)
        if len(word) <= 64:
            self[word] = found
        return found

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where in it each word's ids start and how many they are."""
        plain = pc.match_substring_regex(words, PLAIN)
        for mark in self.marks:
            plain = pc.and_not(plain, pc.match_substring(words, mark))
        easy = words.filter(plain)
        joined = "".join(pc.binary_join(pa.ListArray.from_arrays([0, len(easy)], easy), " ").to_pylist()) + " " * (len(easy) > 0)
        ids = self.ranked.encode_to_numpy("\n".join([*self.pieces.findall(joined.lower()), ""]))
        ends = np.flatnonzero(ids == self.gap)
        other = [self[w] for w in words.filter(pc.invert(plain)).to_pylist()]
        first, size = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        plain = plain.to_numpy(zero_copy_only=False)
        first[plain] = np.append(0, ends + 1)[:-1]
        size[plain] = ends - first[plain]
        size[~plain] = [len(x) for x in other]
        first[~plain] = len(ids) + np.cumsum(size[~plain]) - size[~plain]
        return np.concatenate([ids.astype(self.type), *other]), first, size

    def _texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts laid end to end, and the bounds of each text in them."""
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        listed = split.flatten().dictionary_encode()
        ids, first, size = self._words(listed.dictionary)
        at = listed.indices.to_numpy()
        ends = np.append(0, np.cumsum(size[at]))
        places = np.repeat(first[at] - ends[:-1], size[at]) + np.arange(ends[-1])
        return ids[places], ends[split.offsets.to_numpy() - split.offsets[0].as_py()]

    def encode(self, text: str) -> np.ndarray:
        """The ids that the ``tokenizers`` library gives without added special tokens."""
        found, i = [np.empty(0, self.type)], 0
        while i < len(text):
            j = text.find(" ", i + AT_ONCE // 4)
            j = len(text) if j < 0 else j
            found.append(self._texts(pa.array([text[i:j]]))[0])
            i = j
        return np.concatenate(found)

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null one has none."""
        ends = np.append(0, np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64))
        row = 0
        while row < len(texts):
            end = int(np.searchsorted(ends, ends[row] + AT_ONCE, "right")) - 1
            if end <= row:
                yield self.encode(texts[row].as_py())
                end = row + 1
            else:
                ids, bounds = self._texts(texts.slice(row, end - row))
                yield from np.split(ids, bounds[1:-1])
            row = end


@functools.lru_cache(2)
def load(path: str) -> WordTokens:
    """The tokenizer of a file, kept by each Python worker."""
    return WordTokens(path)
