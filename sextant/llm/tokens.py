"""Token ids of whole texts with a byte-level BPE vocabulary, fast for repeated words."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import tiktoken

# How the vocabulary's texts are cut before merges: the pattern is part of its definition.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between two other characters always starts a new pre-token, whatever stands around it.
WORD_START = re.compile(r"(?<=\S) (?=\S)")


def default_ranks() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def read_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


class TokenIds(dict):
    """Token ids (4 bytes each, little-endian) of a word and the space before it, computed once.

    Special tokens' names in a text are ordinary text.
    """

    def __init__(self, path: str, limit: int = 400_000):
        super().__init__()
        self.encoding, self.limit = read_encoding(path), limit

    def encode(self, text: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(text))
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(word) <= 64:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        """Ids of the whole text."""
        first, *words = WORD_START.split(text)
        if len(self) > self.limit:
            self.clear()
        return self.encode(first) + b"".join(map(self.__getitem__, words))
