"""Small document tables with the oddities that real corpora have."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, digest string"


def documents(spark, texts, sources=("a", "b", None), langs=("en", "de")):
    """Documents numbered from 1; ``size`` and ``digest`` are extra columns whose names operators use inside."""
    rows = [
        (i, t, langs[i % len(langs)], sources[i % len(sources)], None if t is None else len(t), -i, "x")
        for i, t in enumerate(texts, 1)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(seed: int, words: int, vocabulary: int = 300) -> str:
    """Invented prose made up for the tests."""
    rng = random.Random(seed)
    stems = ["ka", "lo", "mi", "tur", "ne", "sal", "vo", "rin", "del", "pa"]
    text = []
    for i in range(words):
        n = min(int(rng.expovariate(1 / 40)), vocabulary)
        text.append(stems[n % 10] + stems[n // 10 % 10] * (n > 9) + stems[n // 100 % 10] * (n > 99))
        if i % 12 == 11:
            text[-1] += ".\n" if i % 24 == 23 else ","
    return " ".join(text)


ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "Two Words", "é ß Ü x", "one", "ONE", "tab\tand  spaces\r\nhere",
    "a\x00b \x1f c", "word " * 30_000, "x" * 100_000, "\U0001f600 smile", None, "",
]
