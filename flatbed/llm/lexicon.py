"""Word-stem lexicons: folding disguised spellings, learning weights, matching in one pass.

Plain Python and numpy on bounded input; ``flatbed.llm.toxicity`` runs it on Spark.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

import ahocorasick
import numpy as np

#: Letters of other scripts that look like a Latin letter, with that letter.
HOMOGLYPHS = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l",
    "м": "m", "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "ԝ": "w", "х": "x",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ı": "i",
}
#: Digits and signs written in place of a letter.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}

_FOLD = str.maketrans(HOMOGLYPHS | SUBSTITUTES | dict.fromkeys(
    "\t\n\v\f\r.,;:!?\"'()[]{}<>|/\\#%&*+=~^`_- “”‘’«»–—…", " ")
    | dict.fromkeys("​‌‍⁠﻿­", ""))

STEM_LENGTHS = range(4, 11)


def fold(text: str) -> str:
    """Lower case, look-alike letters and digit substitutes as Latin letters, words between spaces."""
    return f" {text.lower().translate(_FOLD)} "


def patterns(folded: str) -> set[str]:
    """What a lexicon entry may be: the start of a word (4 to 10 letters) or a whole short word."""
    found = set()
    for word in set(folded.split()):
        found.update(f" {word[:n]}" for n in STEM_LENGTHS if len(word) >= n)
        if len(word) <= STEM_LENGTHS[-1]:
            found.add(f" {word} ")
    return found


def choose(counts: Iterable[tuple[str, int, int]], n_bad: int, n_good: int,
           min_weight: float = 1.0) -> dict[str, float]:
    """Weights of the patterns that set the bad texts apart, and exceptions to them with weight 0.

    ``counts`` holds (pattern, bad texts with it, good texts with it). The weight is the log ratio
    of the two shares, shrunk towards 0 for rare patterns. A pattern is kept when its weight is
    ``min_weight`` or more; a longer pattern below an accepted stem stays out unless its own weight differs
    from the stem's, and becomes an exception (weight 0) when good texts use it as readily.
    """
    weight = {}
    for p, bad, good in counts:
        ratio = math.log((bad + 0.5) / (n_bad + 1)) - math.log((good + 0.5) / (n_good + 1))
        error = math.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5))
        weight[p] = math.copysign(max(0.0, abs(ratio) - error), ratio)
    chosen: dict[str, float] = {}
    for p in sorted(weight, key=lambda x: (len(x), x)):
        stem = next((p[:n] for n in range(len(p) - 1, STEM_LENGTHS[0], -1) if p[:n] in chosen), None)
        if stem is None:
            if weight[p] >= min_weight:
                chosen[p] = weight[p]
        elif weight[p] >= chosen[stem] + 0.5:
            chosen[p] = weight[p]
        elif weight[p] <= 0 < chosen[stem]:
            chosen[p] = 0.0
    return {p: chosen[p] for p in sorted(chosen)}


class Matcher:
    """Finds a lexicon's longest entries in folded text with one Aho-Corasick automaton.

    Matches do not overlap, so spaces are doubled: each word has its own on either side, and an entry that
    ends in a space leaves the next word whole.
    """

    def __init__(self, lexicon: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for p, w in lexicon.items():
            self.automaton.add_word(p[0] + p[1:-1].replace(" ", "  ") + p[-1], w)
        self.empty = not lexicon
        if not self.empty:
            self.automaton.make_automaton()

    def total(self, folded: str) -> float:
        """Weights of the longest matches summed; an exception phrase covers the stem inside it."""
        return 0.0 if self.empty else sum(w for _, w in self.automaton.iter_long(folded.replace(" ", "  ")))
