"""Small made-up documents for the tests."""

from __future__ import annotations

import random
import re

ODD_TEXTS = [None, "", " ", "\n\n", "x", "ñ", "?!", "one two", "a " * 30_000]


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeghiklmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(words))


def changed(text: str, seed: int, share: float) -> str:
    """``text`` with about this share of its words replaced."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10 ** 6)}" if rng.random() < share else w for w in text.split(" "))


def shingle_set(text: str | None, n: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset()


def components(nodes: list, edges: list[tuple]) -> dict:
    """The smallest node that each node reaches, one step at a time."""
    label = {n: n for n in nodes}
    moved = True
    while moved:
        moved = False
        for a, b in edges:
            least = min(label[a], label[b])
            moved |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label
