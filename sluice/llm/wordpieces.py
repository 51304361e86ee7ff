"""Tokenizing whole texts with public tokenizer files.

A tokenizer treats words, numbers and marks independently, so each distinct
piece of a text is encoded once and remembered by the worker while it stays in use;
ids are kept as bytes, which makes a text's ids one join of remembered pieces.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

END = b"\0\0\0\0"  # id 0, which closes every document
# The characters that Unicode calls white space.
_SPACE = "\t-\r \x85\xa0  -     　"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = "!-&(-/:-@[-`{-~"  # of ASCII, without the apostrophe, which may belong to the letters after it
_OTHER = f"[^{_LETTERS}0-9!-/:-@[-`{{-~{_SPACE}]"
# Runs of plain letters, digits or marks are tokenized apart from what surrounds them; a run that meets any other character
# is left together with all that follows it up to white space.
_RUN = f"(?:[{_LETTERS}]++|[0-9]++|[{_MARKS}]++(?!'))(?!{_OTHER})|"
# Byte-level vocabularies keep white space: one blank belongs to the word after it.
_KEPT = re.compile(f" ?(?:{_RUN}[^{_SPACE}]+)|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_DROPPED = re.compile(f"{_RUN}[^{_SPACE}]+")
_WORD = re.compile(f" ?[{_LETTERS}]+")
_BLANK = re.compile(f"[{_SPACE}]+")
_encoders: dict[str, PieceEncoder] = {}


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with the tokenizer stored at ``path``."""

    def __init__(self, path: str, remembered: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.remembered = remembered
        self.memo: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # what was remembered before ``memo`` was last full
        keeps_space = bool(self._ids(" "))
        self.pattern = _KEPT if keeps_space else _DROPPED
        # Many new pieces are encoded in one call, divided by a mark that no piece holds.
        self.mark = "\n" if keeps_space else " \x01 "
        self.mark_ids = self._ids(self.mark)
        # New words need no further splitting: their characters are replaced as the tokenizer would, then only merged.
        self.merger = Tokenizer(self.tokenizer.model)
        normalizer, as_bytes = self.tokenizer.normalizer, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.divider = as_bytes.pre_tokenize_str("\n")[0][0]
        self.merger.pre_tokenizer = pre_tokenizers.Split(self.divider, "isolated")
        plain = [" ", *filter(_WORD.fullmatch, map(chr, range(256)))]
        self.characters = {ord(c): as_bytes.pre_tokenize_str(normalizer.normalize_str(c) if normalizer else c)[0][0] for c in plain}

    def _ids(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _learn_words(self, words: list[str]) -> None:
        groups = [words[at:at + 500] for at in range(0, len(words), 500)]
        joined = self.merger.encode_batch_fast([self.divider.join([*group, ""]).translate(self.characters) for group in groups],
                                               add_special_tokens=False)
        for group, encoding in zip(groups, joined):
            ids = np.array(encoding.ids, np.uint32)
            ends = np.flatnonzero(ids == ids[-1])  # the divider closes every word
            packed, starts = ids.tobytes(), [0, *(ends * 4 + 4).tolist()]
            self.memo.update((word, packed[a:b]) for word, a, b in zip(group, starts, (ends * 4).tolist()))

    def _learn(self, pieces: list[str]) -> None:
        plain = [piece for piece in pieces if "\x01" not in piece and not _BLANK.fullmatch(piece)]
        mark = int.from_bytes(self.mark_ids, "little")
        groups = [plain[at:at + 500] for at in range(0, len(plain), 500)]
        joined = self.tokenizer.encode_batch_fast([self.mark.join(group) for group in groups], add_special_tokens=False)
        for group, encoding in zip(groups, joined):
            start, ids = 0, encoding.ids
            for piece in group[:-1]:
                end = ids.index(mark, start)
                self.memo[piece] = _packed(ids[start:end])
                start = end + 1
            self.memo[group[-1]] = _packed(ids[start:])
        for piece in set(pieces).difference(plain):
            self.memo[piece] = self._ids(piece)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, the same as the tokenizer gives for the text as a whole."""
        out: list[bytes] = []
        for at in range(0, len(texts), 256):
            if len(self.memo) > self.remembered:
                self.older, self.memo = self.memo, {}
            split = [None if any(token in text for token in self.special) else self.pattern.findall(text)
                     for text in texts[at:at + 256]]
            new = set().union(*filter(None, split)).difference(self.memo)
            known = new & self.older.keys()
            self.memo.update((piece, self.older[piece]) for piece in known)
            new -= known
            words = set(filter(_WORD.fullmatch, new))
            self._learn_words(sorted(words))
            self._learn(sorted(new - words))
            recall = self.memo.__getitem__
            out += [self._ids(text) if pieces is None else b"".join(map(recall, pieces))
                    for text, pieces in zip(texts[at:at + 256], split)]
        return out


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file; it outlives the task and keeps what it remembers."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
