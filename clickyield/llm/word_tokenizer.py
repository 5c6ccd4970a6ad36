"""Tokenizes texts with a `tokenizers` file, merging each repeated word once.

Byte-pair merging never crosses the pieces that a pre-tokenizer cuts a text
into, so a text's ids are its pieces' ids in order.  Web text repeats most of
its words: remembering their ids saves most of the merging and gives the very
ids that encoding the whole text would.  Texts with added tokens written out,
or with characters outside the Latin blocks, are encoded whole, and so is every
text where the file cuts texts in another way than the two known here.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Unicode's letters, numbers and white space below U+0250.
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_NUMBER = "0-9²³¹¼-¾"
_SPACE = "\t-\r \x85\xa0"
_SUFFIXES = "'s|'t|'re|'ve|'m|'ll|'d"
# The first known way keeps white space, the second drops it and lowers letters.
_KEEPING = re.compile(
    f"{_SUFFIXES}| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_DROPPING = re.compile(f"{_SUFFIXES}|[{_LETTER}]+|[{_NUMBER}]|[^{_SPACE}{_LETTER}{_NUMBER}]+")
_OTHER_BLOCKS = re.compile(r"[^\x00-ɏ]")

# How a vocabulary file states them.
_LOWERED = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
]}
_WORDS = {"type": "Split", "pattern": {"Regex": _SUFFIXES + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True}


def _cutter(settings: dict) -> re.Pattern | None:
    """The pattern of the pieces that a vocabulary file cuts texts into, or None if it is not a known one."""

    def to_bytes(step: dict, cuts: bool) -> bool:
        return step.get("type") == "ByteLevel" and not step["add_prefix_space"] and step.get("use_regex", True) == cuts

    model, normalizer, cut = settings["model"], settings.get("normalizer"), settings.get("pre_tokenizer") or {}
    if model.get("type") != "BPE" or model.get("dropout"):
        return None
    if normalizer is None and to_bytes(cut, True):
        return _KEEPING
    steps = cut.get("pretokenizers", [])
    if normalizer == _LOWERED and len(steps) == 2 and steps[0] == _WORDS and to_bytes(steps[1], False):
        return _DROPPING
    return None


class _PieceIds(dict):
    """piece -> its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, model):
        super().__init__()
        self.model = model
        self.as_char = {}
        cut = ByteLevel(add_prefix_space=False, use_regex=False)
        for code in range(0x250):  # the vocabulary spells a character's bytes with printable stand-ins
            self.as_char[code] = "".join(s for s, _ in cut.pre_tokenize_str(chr(code)))

    def __missing__(self, piece: str) -> bytes:
        ids = np.array([t.id for t in self.model.tokenize(piece.translate(self.as_char))], "<u4").tobytes()
        self[piece] = ids
        return ids


class WordTokenizer:
    """`encode` gives a text's ids as little-endian unsigned 32-bit integers.

    `max_pieces` bounds what is remembered; beyond it the memory starts afresh.
    """

    def __init__(self, path: str, max_pieces: int = 600_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.cutter = _cutter(settings)
        self.lowercases = self.cutter is _DROPPING
        self.added = [t["content"].lower() if self.lowercases else t["content"] for t in settings["added_tokens"]]
        self.vocabulary_size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.max_pieces = max_pieces
        self.known = _PieceIds(self.tokenizer.model)

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """A null text has no ids, like an empty one."""
        if not text:
            return b""
        plain = text.lower() if self.lowercases else text
        if self.cutter is None or any(token in plain for token in self.added) or _OTHER_BLOCKS.search(plain):
            return self.encode_whole(text)
        if len(self.known) > self.max_pieces:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, self.cutter.findall(plain)))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker process's tokenizer for a file; what it learns serves later tasks."""
    return WordTokenizer(path)
