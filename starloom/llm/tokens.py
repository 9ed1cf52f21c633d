"""Token ids of whole texts, with the ids of frequent words kept per Python worker.

The ids are those of the ``tokenizers`` library. A tokenizer that lower-cases, drops white
space and never joins text across it gives the same ids for a text as for its pieces
between spaces, one after another. Words repeat, so each worker keeps the ids of the pieces
it has met and runs the library only on new ones. Other tokenizers get whole texts.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

#: New pieces that a worker keeps before those not met since the last time go. With the
#: words that they hold, about 250 MB.
KEPT_PIECES = 400_000
#: Longer pieces are rare, so keeping them would only take memory.
KEPT_LENGTH = 64

# Printable Latin letters and marks without the dotted capital I: each has one lower-case
# letter, the same everywhere, and no composed forms.
_LATIN = regex.compile(r"[!-~¡-įı-ɏ]+")
_WHITE_SPACE_DROPPED = {"NFC", "Replace", "Lowercase"}


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class TextIds(dict):
    """Maps a piece of text to its ids, as bytes of little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._words: dict[str, bytes] = {}
        self._model = self._tokenizer.model
        self._earlier: dict[str, bytes] = {}
        # The model reads bytes written as characters; here, those of each Latin letter.
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bytes = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xA1, 0x250)}
        self._split = self._word_pattern(json.loads(self._tokenizer.to_str()))

    @staticmethod
    def _word_pattern(config: dict):
        """The pattern of words, or None where texts can't be cut at spaces."""
        steps = (config.get("normalizer") or {}).get("normalizers", [])
        parts = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if ({s["type"] for s in steps} == _WHITE_SPACE_DROPPED and len(parts) == 2
                and parts[0]["type"] == "Split" and parts[0]["invert"]
                and parts[0]["behavior"] == "Removed" and parts[1]["type"] == "ByteLevel"
                and config["model"]["type"] == "BPE"):
            return regex.compile(parts[0]["pattern"]["Regex"])
        return None

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text is empty."""
        if not text:
            return b""
        if self._split is None:
            return self._library(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def _library(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self._earlier.get(piece)
        if ids is None:
            ids = self._new(piece)
        if len(piece) <= KEPT_LENGTH:
            if len(self) >= KEPT_PIECES:
                self._earlier = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def _new(self, piece: str) -> bytes:
        if piece.isascii():
            if piece.isalpha():
                return self._word(piece.lower())
            if piece[-1:] in ".," and piece[:-1].isalpha():
                return self._word(piece[:-1].lower()) + self._word(piece[-1])
        # "<|" may open a special token, which the library finds before it lower-cases.
        if _LATIN.fullmatch(piece) and "<|" not in piece:
            return b"".join(map(self._word, self._split.findall(piece.lower())))
        return self._library(piece)

    def _word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            as_bytes = word if word.isascii() else word.translate(self._bytes)
            ids = b"".join([t.id.to_bytes(4, "little") for t in self._model.tokenize(as_bytes)])
            if len(word) <= KEPT_LENGTH:
                if len(self._words) >= KEPT_PIECES:
                    self._words.clear()
                self._words[word] = ids
        return ids


@functools.lru_cache(maxsize=1)
def text_ids(path: str) -> TextIds:
    """The ids of one tokenizer file, loaded once per Python worker."""
    return TextIds(path)
