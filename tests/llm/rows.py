"""Small document tables with the odd cases that every operator must bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def prose(seed: int, words: int) -> str:
    """Made-up words in a fixed order for each seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioubdklmnrst") for _ in range(draw.randint(1, 8))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, odd spacing, a very long word, a long text, copies and near copies."""
    base = prose(1, 300)
    edited = base.split(" ")
    edited[150] = "changed"
    return [None, "", " ", "one", "two  spaces and\ttabs \n", "x" * 5000, prose(2, 20_000), base, base,
            " ".join(edited), prose(3, 80) + " " + " ".join(edited[:120]), "Ünï çödé ΣΑΣ 漢字 🎉 é",
            "again " * 400, "A B C D", "a b c d", "<|endoftext|> it's 12.5", None]


def documents(spark, texts=None):
    """Documents with ascending ids that don't start at 0, dealt over several partitions."""
    texts = odd_texts() if texts is None else texts
    rows = [(10 + 3 * i, t, "xx", "s", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3) if rows else spark.createDataFrame([], SCHEMA)
