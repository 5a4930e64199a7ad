"""Token ids of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64

import numpy as np

# How byte-level BPE cuts text into pieces before merging bytes within each piece.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ID = np.dtype("<u4")
#: Stands for one token of its own, numbered after all others.
END_MARK = "<|endoftext|>"


class _Uneven(Exception):
    """White space meets a space, so that cutting there would change the tokens."""


class TokenBytes(dict):
    """The ids of words, as little-endian unsigned 32-bit bytes, worked out once each.

    A text whose spaces stand alone has the same tokens as its words do one by
    one, each with the space before it; other texts are encoded whole.
    ``ranks_path`` names a file of base64 tokens and their ranks.
    """

    def __init__(self, ranks_path: str, most_words: int = 300_000):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={END_MARK: len(ranks)})
        self._most_words = most_words

    def _encode(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), ID).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Uneven
        if len(self) >= self._most_words:
            self.clear()
        ids = self[word] = self._encode(" " + word)
        return ids

    def of_text(self, text: str) -> bytes:
        """The ids of a whole text, in which ``END_MARK`` is one token."""
        if END_MARK in text:
            return np.array(self._encoding.encode(text, allowed_special="all"), ID).tobytes()
        first, *rest = text.split(" ")
        try:
            if first[-1:].isspace():
                raise _Uneven
            return self._encode(first) + b"".join(map(self.__getitem__, rest))
        except _Uneven:
            return self._encode(text)
