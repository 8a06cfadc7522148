"""Similar texts against a comparison of all pairs."""

from __future__ import annotations

import random
import unicodedata
from itertools import combinations

from tracksmith.operators.similar_text import similar_names, similar_pairs


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _changed(draw: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = draw.randrange(len(text) + 1)
        text = text[:at] + draw.choice(["", "a", "b", "𝄞"]) + text[at + draw.randint(0, 1) :]
    return text


def test_no_similar_pair_is_lost(spark):
    """Texts over a small alphabet, with as many changes as are allowed and more, in two groups."""
    draw = random.Random(3)
    texts = {""}
    for length in [*range(1, 32), 47, 80]:
        text = "".join(draw.choice("abcé𝄞") for _ in range(length))
        texts.update([text, *(_changed(draw, text, draw.randint(1, length // 5 + 2)) for _ in range(6))])
    rows = [(group, text) for group in (1, 2) for text in texts if group == 1 or len(text) % 2]
    found = similar_pairs(spark.createDataFrame([*rows, *rows, (1, None)], "grp long, text string"), ["grp"]).collect()
    expected = set()
    for (g, a), (h, b) in combinations(rows, 2):
        if g == h and a and b and abs(len(a) - len(b)) <= 20 and (d := _distance(a, b)) <= max(len(a), len(b)) // 5:
            expected.add((g, *sorted((a, b), key=str.encode), d))
    assert len(expected) > 100
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_names_are_compared_by_letters_and_digits(spark):
    """All names are made up."""
    names = ["Ana Belle", "ANA-BELLE", "Anna Belle", "甲乙丙丁戊", "甲乙丙丁己", "Bo", "Bob", "b o!", "?!", "", None, "Nº 12345", "No 12345", "Ana Belle"]
    found = {tuple(r) for r in similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    key = {n: "".join(c for c in n.lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd") for n in names if n}
    expected = {
        (*sorted((a, b), key=str.encode), _distance(key[a], key[b])) for a, b in combinations(key, 2)
        if key[a] and key[b] and _distance(key[a], key[b]) * 5 <= max(len(key[a]), len(key[b]))
    }
    assert found == expected and ("ANA-BELLE", "Ana Belle", 0) in found and ("ANA-BELLE", "Anna Belle", 1) in found
