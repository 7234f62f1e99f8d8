"""Large groups of texts that are alike but not near duplicates, with true near duplicates among them."""

from __future__ import annotations

import random

from tabulae.llm import near_duplicates

from .corpus import documents


def _changed(words: list[str], rng: random.Random, places: int) -> list[str]:
    words = list(words)
    for _ in range(places):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**9)}"
    return words


def _components(texts: list[list[str]], least: float) -> list[int]:
    """Smallest index that similar texts lead to, by comparing all pairs."""
    sets = [{tuple(words[k : k + 5]) for k in range(len(words) - 4)} for words in texts]
    found = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= least * len(sets[i] | sets[j]) and found[i] != found[j]:
                low, high = sorted((found[i], found[j]))
                found = [low if c == high else c for c in found]
    return found


def test_pairs_within_a_group_are_found_in_every_block(spark, monkeypatch):
    # Made-up texts: 150 versions of one, most pairs just too different, and a near copy of every fifth.
    rng = random.Random(3)
    base = [f"b{k}" for k in range(400)]
    versions = [_changed(base, rng, 6) for _ in range(150)]
    texts = versions + [_changed(version, rng, 2) for version in versions[::5]]
    expected = _components(texts, near_duplicates.SIMILARITY)
    assert 30 < len(set(expected)) < 151
    # Small blocks, so that pairs are spread over many of them.
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 60_000)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    classes = {r.doc_id: r.class_id for r in near_duplicates.with_class(documents(spark, [" ".join(words) for words in texts])).collect()}
    first = min(classes)
    assert [classes[first + k] - first for k in range(len(texts))] == expected
