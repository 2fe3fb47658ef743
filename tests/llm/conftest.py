import random

import pytest

ODD = [
    (1, None), (2, ""), (3, " \n\t "), (None, "no id at all here"), (4, "a b c d e f"), (4, "a b c d e f"),
    (5, "x" * 120_000), (6, "word " * 30_000), (7, "Ünï çödé 😀 ▁ \\ [INST]"),
]


def prose(seed: int, words: int) -> str:
    """Invented sentences, made up for the tests."""
    draw = random.Random(seed)
    parts = ["".join(draw.choice(["ka", "lo", "mi", "ne", "ru", "ta", "so", "vi"]) for _ in range(draw.randint(1, 4))) for _ in range(words)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(parts))


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table, with columns whose names clash with those the operators make."""

    def build(rows):
        wide = [(i, t, "en", "host", "mine", 1, 0.5) for i, t in rows]
        return spark.createDataFrame(wide, "doc_id long, text string, lang string, source string, fingerprint string, component_id int, score double")

    return build
