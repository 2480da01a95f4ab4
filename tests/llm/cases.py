"""Small made-up documents with nulls, ties, repeats and odd characters."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, pieces string"


def documents(spark, rows: int = 60):
    """Invented texts, near copies of them, shared passages, and odd rows; two columns have clashing names."""
    rng = random.Random(3)
    words = ["".join(rng.choices(["ka", "lo", "mi", "tré", "su", "vo"], k=rng.randint(1, 4))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts = []
    for number in range(rows):
        text = " ".join(rng.choices(words, k=rng.randint(30, 120)))
        if number % 7 == 3:
            edited = texts[number - 3].split(" ")
            edited[rng.randrange(len(edited))] = "Changed"
            text = " ".join(edited)
        elif number % 5 == 0:
            text += "\n" + passage + "\n" + text
        texts.append(text)
    texts += [None, "", " \n\t ", "one", "one", "two words", "Σ ΑΣ\x1cx <|endoftext|> \U0001f642", texts[4], texts[4],
              "ab " * 4000]
    return spark.createDataFrame([
        (n, text, None if n % 9 == 0 else "xx", None if n % 11 == 0 else f"s{n % 3}", len(text or ""), "x", "y")
        for n, text in enumerate(texts)], SCHEMA)
