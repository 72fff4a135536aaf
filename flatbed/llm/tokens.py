"""Token ids of a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import cache

import tiktoken

#: The vocabulary's split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's added token and its id; text on either side is encoded on its own.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256

#: White space as the split pattern means it.
WHITE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Longer runs of white space are encoded apart: at a million, the pattern's look-ahead overflows its stack.
LONG_RUN = 500_000


@cache
def byte_bpe(folder: str) -> Callable[[str], list[int]]:
    """A function from text to ids of the vocabulary ``byte_bpe_50k`` of ``folder``; read once a process."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    ordinary, white = (tiktoken.Encoding("byte_bpe_50k", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
                       for pattern in (PATTERN, r"\s+"))

    def between(text: str) -> list[int]:
        if len(text) <= LONG_RUN:
            return ordinary(text)
        ids, at = [], 0
        for run in WHITE.finditer(text):
            if run.end() - run.start() > LONG_RUN:
                end = run.end() - (run.end() < len(text))  # the last one goes with the word that follows
                ids += ordinary(text[at:run.start()]) + white(text[run.start():end])
                at = end
        return ids + ordinary(text[at:])

    def encode(text: str) -> list[int]:
        first, *rest = text.split(END_OF_TEXT)
        ids = between(first)
        for part in rest:
            ids += [END_OF_TEXT_ID, *between(part)]
        return ids
    return encode
