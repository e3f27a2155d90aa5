"""Small tables that the tests build. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, place int, row string, content string"
PASSAGE = "seven quiet lanterns drift over the frozen harbour while twelve sailors count their coins in silence"


def words(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeilmnorstu", k=draw.randint(2, 7))) for _ in range(n))


def odd_documents() -> list[tuple]:
    """Copies, near copies, NULLs, blanks, long and repeated texts, and clashing column names."""
    base = words(120, 1)
    near = base.split()
    near[60] = "changed"
    texts = [
        base, base, " ".join(near), base.upper(), None, "", " \n\t ", "one", "one two", "Y " * 40,
        f"{words(30, 2)} {PASSAGE} {words(30, 3)}", PASSAGE.upper() + "!", words(30_000, 4),
        "line a\nline b\nline a\n\nline a", "à b  c  d <|endoftext|> <s> é😀 ▁ x", words(9, 5),
        "buy ### now *** " * 10, words(60, 6) + "\n" + words(60, 6),
    ]
    rows = [(i, t, "en" if i % 2 else None, i, "r", None) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[12], (None, words(40, 7), None, None, None, "c"), (None, None, None, None, None, None)]
