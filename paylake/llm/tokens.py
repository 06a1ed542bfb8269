"""Fast exact encoding with a ``tokenizers`` vocabulary.

Vocabularies of both kinds used here cut a text into words before merging
bytes.  Texts are therefore cut into words a batch at a time, each different
word is encoded once, and its ids are put wherever the word stands.  A task
keeps the ids of a bounded number of words.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Put before each word to cut there.
CUT = "\0"
SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: The word patterns of the two kinds: spaces kept, or dropped along with case.
ENDINGS = "'(?:[stmd]|re|ve|ll)", " ?'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])"
WORD = rf"| ?\p{{L}}+| ?\p{{N}}+| ?[^{CUT}{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+"
#: White space before a word's own: it forms a word by itself.
RUN = rf"([{SPACE}]+)([{SPACE}][^{SPACE}])"
#: Characters that Arrow's patterns do not know may be letters to the vocabulary.
UNKNOWN = rf"{CUT}|[^\p{{L}}\p{{M}}\p{{N}}\p{{P}}\p{{S}}\p{{Z}}\p{{C}}]"
KEPT_WORDS = 200_000


def _byte_letters() -> str:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return "".join([chr(b if b in plain else next(rest)) for b in range(256)])


BYTE_LETTERS = _byte_letters()


class _Words(dict):
    """Ids (little-endian unsigned 32-bit) of each word, kept up to a bound."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= 64:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts exactly as the vocabulary does, without special tokens added."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.keeps_spaces = self.tokenizer.normalizer is None
        self.pattern = ENDINGS[not self.keeps_spaces] + WORD
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "|".join([UNKNOWN, *added])
        self.words = _Words(self._word)

    def release(self) -> None:
        """Forget all words, as the worker process outlives its task."""
        self.words.clear()

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word with the space before it, if any."""
        letters = word.removeprefix(" ")
        if not letters.isalpha():
            return self._whole(word)
        if not self.keeps_spaces:
            if not self._is_settled(letters) or "Σ" in letters:
                return self._whole(word)
            word = letters.lower()
        coded = charmap_decode(word.encode(), "strict", BYTE_LETTERS)[0]
        return array("I", [t.id for t in self.model.tokenize(coded)]).tobytes()

    @staticmethod
    def _is_settled(text: str) -> bool:
        """Whether the vocabulary's normalizer leaves every letter a single letter."""
        return text.isascii() or unicodedata.is_normalized("NFC", text) and "İ" not in text

    def _cut(self, texts: pa.Array) -> pa.Array:
        """The texts with ``CUT`` between words."""
        runs = pc.replace_substring_regex(texts, RUN, rf"{CUT}\1{CUT}\2")
        words = pc.replace_substring_regex(runs, self.pattern, rf"{CUT}\0")
        if self.keeps_spaces or pc.all(pc.string_is_ascii(texts)).as_py():
            return words
        settled = pa.array([self._is_settled(text) for text in texts.to_pylist()])
        return pc.if_else(settled, words, pc.replace_substring(texts, " ", f"{CUT} "))

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        pieces = pc.split_pattern(self._cut(texts), CUT)
        words = pieces.flatten().dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array([self.words[word] for word in different], pa.binary())
        _, ends, data = ids.take(words.indices).buffers()
        starts = np.frombuffer(ends, np.int32)[pieces.offsets.to_numpy()]
        coded = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(starts), data])
        uncut = pc.match_substring_regex(texts, self.uncut)
        whole = [self._whole(text) for text in texts.filter(uncut).to_pylist()]
        return pc.replace_with_mask(coded, uncut, pa.array(whole, pa.binary())) if whole else coded

    def encode(self, text: str) -> bytes:
        """Ids of one text."""
        return self.encode_all(pa.array([text]))[0].as_py()


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, kept by each worker process."""
    return Encoder(path)
