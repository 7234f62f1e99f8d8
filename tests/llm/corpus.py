"""Made-up texts for the tests of the corpus operators."""

from __future__ import annotations

import random
import re

DOCS = "doc_id bigint, text string, lang string, component string, node string, quality string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def folded(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def prose(seed: int, words: int) -> str:
    """Invented words in sentences and lines."""
    rng = random.Random(seed)
    out = []
    for k in range(words):
        word = "".join(rng.choice(["ba", "é", "tor", "in", "que", "ß", "lum"]) for _ in range(rng.randint(1, 4)))
        out.append(word + rng.choice([" "] * 12 + [". ", "\n"]))
    return "".join(out).strip()


def documents(spark, texts: list[str | None], ids: list[int | None] | None = None):
    """Documents with extra columns named like the operators' own."""
    ids = ids or list(range(len(texts)))
    return spark.createDataFrame([(i, t, "xx", "c", "n", "q") for i, t in zip(ids, texts)], DOCS)


def odd_texts() -> list[str | None]:
    """NULL, empty, white space, marks only, one very long text, repeated texts."""
    same = prose(1, 300)
    return [None, "", " \n\t", "!!! ???", "a", prose(2, 30_000), same, same, "ab " * 900, None, prose(3, 80)]
