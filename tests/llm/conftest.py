"""Small made-up documents with the odd cases every corpus operator must take."""

from __future__ import annotations

import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_chars long, length string, size string, key string, row string"


def prose(seed: int, words: int) -> str:
    """Invented words: no two seeds share a run of five."""
    rng = random.Random(seed)
    made = ["".join(rng.choice("abcdefgéö") for _ in range(rng.randint(3, 9))) for _ in range(words)]
    return "".join(w + (".\n" if i % 9 == 8 else " ") for i, w in enumerate(made))


def odd_rows() -> list[tuple]:
    base, passage = prose(1, 300), prose(2, 90)
    words = base.split(" ")
    near = " ".join(w if i % 100 else "changed" for i, w in enumerate(words))
    texts = {
        1: base, 2: near, 3: base, 4: base.upper(), 5: prose(5, 60) + passage + prose(6, 50),
        6: passage + prose(7, 200), 7: None, 8: "", 9: " \t\n", 10: "one two", 11: "One  TWO", 12: prose(12, 9000),
        13: "again and again we say it " * 12, 14: "x" * 5000, 15: prose(15, 20) * 2,
    }
    rows = [(i, t, f"s{i % 3}", len(t or ""), "clash", "clash", "clash", "clash") for i, t in texts.items()]
    rows.append(rows[4])  # a repeated row
    rows.append((None, prose(16, 80), None, 0, None, None, None, None))
    return rows


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
