"""Made-up texts for the corpus tests."""

from __future__ import annotations

import random


def prose(words: int, seed: int) -> str:
    """Text of random words, a line break about every fifteen."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefghijklmnoprstuvw") for _ in range(draw.randint(2, 9)))
    return "".join(word() + ("\n" if draw.random() < 0.07 else " ") for _ in range(words))


#: Null, empty, blank, tiny, very long, repeated and near texts.
ODD = [None, "", " \n\t\n", "one", "ä ß 漢字 😀", prose(60_000, 1), prose(300, 2), prose(300, 2),
       prose(300, 2).replace(" ", "  ", 1) + " end", "same line here\n" * 40, "x" * 3_000]
