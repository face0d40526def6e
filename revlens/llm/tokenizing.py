"""Encoding whole texts with a `tokenizers` vocabulary, fast enough for a corpus.

Words repeat far more often than texts do, so the ids of each space-delimited piece are
kept in a bounded cache and only pieces not seen before reach the tokenizer. The result
equals encoding the whole text: in byte-level and word-level pre-tokenizers a blank after
a visible character always starts a new token. Texts with special tokens are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice
from operator import attrgetter

import numpy as np

#: Signs that pre-tokenizers keep apart from a word before them.
_SIGNS = "!\"#$%&()*+,-./:;=?@"
#: Visible characters with the blanks before them, or the blanks at the end.
_PARTS = re.compile(r"\s*\S+|\s+")
#: Special tokens, and characters that only Python takes for blanks.
_WHOLE = re.compile(r"<\||[\x1c-\x1f]")
_id = attrgetter("id")


class _Pieces(dict):
    """The ids of each piece of a text with the space before it, found when first asked for."""

    def __init__(self, encode_piece):
        self.encode_piece = encode_piece

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[-1].isspace():
            raise KeyError(piece)  # what follows belongs to it
        self[piece] = ids = self.encode_piece(f" {piece}")
        return ids


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    `max_pieces` bounds the cache (about 200 bytes a piece). A full cache keeps its older
    half, as frequent words come early.
    """

    def __init__(self, tokenizer_file: str, max_pieces: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model, self.max_pieces = self.tokenizer.model, max_pieces
        self.pieces, self.signs = _Pieces(self._any), {}
        normalizer, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer.pre_tokenize_str
        shown = lambda text: [s for s, _ in split(normalizer.normalize_str(text) if normalizer else text)]
        # How a word reaches the model after each blank: ids of the blank, and what of it the word begins with.
        self.blanks = {}
        for blank in ("", " ", "\n"):
            *before, word = shown(f"{blank}Ab")
            if word[-2:] in ("Ab", "ab"):
                self.blanks[blank] = b"".join(map(self._model_ids, before)), word[:-2]
        # How its letters do: byte-level vocabularies spell accented ones with two signs.
        self.lower = shown("Ab") == ["ab"]
        self.spelling = str.maketrans({c: "".join(shown(c)) for c in map(chr, range(256)) if c.isalpha()})

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _model_ids(self, word: str) -> bytes:
        return array("I", map(_id, self.model.tokenize(word))).tobytes()

    def _word(self, part: str) -> bytes | None:
        """The ids of a word of Latin letters, the blank before it and the signs after it; None for all else."""
        word = part.rstrip(_SIGNS)
        signs, blank = part[len(word) :], word[:1] if word[:1] in " \n" else ""
        word = word[len(blank) :]
        plain = word.isascii()
        if not word.isalpha() or not (plain or max(word) < "\u0100") or blank not in self.blanks:
            return None
        key = word if blank == " " else f"{blank} {word}"  # no piece holds a space
        ids = self.pieces.get(key)
        if ids is None:
            before, start = self.blanks[blank]
            spelt = (word.lower() if self.lower else word) if plain else word.translate(self.spelling)
            self.pieces[key] = ids = before + self._model_ids(start + spelt)
        if not signs:
            return ids
        if signs not in self.signs:
            if len(self.signs) > 10_000:
                self.signs = {}
            self.signs[signs] = self._whole(signs)
        return ids + self.signs[signs]

    def _any(self, text: str) -> bytes:
        """The ids of a text with any blanks."""
        ids = self._word(text)
        if ids is None and _WHOLE.search(text):
            return self._whole(text)
        return b"".join([self._word(p) or self._whole(p) for p in _PARTS.findall(text)]) if ids is None else ids

    def encode(self, texts: Sequence[str], block_chars: int = 200_000) -> Iterator[bytes]:
        """The ids of each text, in order; an empty text has none.

        The cache may outgrow its bound by the pieces of `block_chars` characters.
        """
        chars = 0
        for text in texts:
            chars += len(text)
            if chars >= block_chars:
                chars = 0
                if len(self.pieces) > self.max_pieces:
                    kept = list(islice(self.pieces.items(), self.max_pieces // 2))
                    self.pieces.clear()
                    self.pieces.update(kept)
            first, *rest = text.split(" ")
            try:
                if "<|" in text or first[-1:].isspace() or not first:
                    ids = self._any(text)
                else:
                    ids = self._any(first) + b"".join(map(self.pieces.__getitem__, rest))
            except KeyError:
                ids = self._any(text)
            yield ids


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder for all tasks that a worker process runs, so that its cache stays warm."""
    return PieceEncoder(tokenizer_file)
