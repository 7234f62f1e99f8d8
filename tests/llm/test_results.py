"""Operators against brute force, exact round trips and planted cases, on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulae.llm import (
    chat_format, decontamination, license_scan, line_dedup, near_duplicates, plans, quality_classifier, quality_rules, repeated_spans, secret_scan, sequence_packing,
)
from tests.llm.corpus import WORD, documents, folded, prose


def _edited(text: str, every: int) -> str:
    return " ".join("changed" if k % every == 3 else w for k, w in enumerate(text.split(" ")))


def test_near_copies_share_a_class_and_others_do_not(spark):
    base = prose(5, 400)
    half = base[: len(base) // 3] + prose(6, 400)
    texts = [prose(k, 200) for k in range(10, 20)] + [base, base, _edited(base, 150), half] + [_edited(base + f" end{k}", 190 + k) for k in range(30)]
    classes = {r.doc_id: r.class_id for r in near_duplicates.with_class(documents(spark, texts)).collect()}
    copies = {10, 11, 12, *range(14, 44)}
    assert {classes[k] for k in copies} == {10}
    assert all(classes[k] == k for k in set(classes) - copies)


def test_near_copies_made_of_frequent_passages_are_found(spark):
    passages, rng, chosen = [prose(k, 40) for k in range(100, 112)], random.Random(1), []
    while len(chosen) < 60:
        some = set(rng.sample(range(12), 5))
        if all(len(some & other) < 4 for other in chosen):
            chosen.append(some)
    texts = [" ".join(passages[k] for k in sorted(some)) for some in chosen]
    # With single slots as bands, the groups of the last text and its copy have 18 more central texts.
    found = near_duplicates.with_class(documents(spark, [*texts, _edited(texts[51], 150)]), bands=4, band_slots=1).collect()
    assert {r.doc_id: r.class_id for r in found} == {**{k: k for k in range(60)}, 60: 51}


def test_signatures_estimate_weighted_similarity():
    a = [f"w{k}" for k in range(300)] + ["again and again and"] * 5
    b = ["x" if k % 40 == 7 else w for k, w in enumerate(a)]
    texts = pa.array([" ".join(a), " ".join(b)])
    first, second = near_duplicates.signatures(texts, 4000)
    sides = [near_duplicates._weighted(texts.slice(k, 1))[1:] for k in (0, 1)]
    x, y = (dict(zip(s.tolist(), w.tolist())) for s, w in sides)
    exact = sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x.keys() | y.keys()) for i in x.keys() & y.keys())
    assert near_duplicates.probability_jaccard(*sides) == pytest.approx(exact)
    assert (first == second).mean() == pytest.approx(exact, abs=0.04)


@pytest.mark.parametrize("group_runs", [2000, 1])
def test_repeated_passages_by_brute_force(spark, group_runs):
    length, shared = 40, prose(7, 30)
    texts = [prose(30, 60), shared[:39] + "!", "?" + shared + prose(31, 20), prose(32, 10) + shared[3:70] + "é", "ab" * 70, shared, shared, "", None]
    data = [(t or "").encode() for t in texts]
    counts = collections.Counter(b[k : k + length] for b in data for k in range(len(b) - length + 1))
    first: dict[bytes, tuple] = {}
    want = {True: [], False: []}
    for i, b in enumerate(data):
        for k in range(len(b) - length + 1):
            first.setdefault(b[k : k + length], (i, k))
        for keep_first in want:
            gone = [False] * len(b)
            for k in range(len(b) - length + 1):
                s = b[k : k + length]
                if counts[s] > 1 and not (keep_first and first[s] == (i, k)):
                    gone[k : k + length] = [True] * length
            want[keep_first].append((i, bytes(c for c, g in zip(b, gone) if not g), sum(gone)))
    for keep_first in want:
        got = repeated_spans.without_repeats(documents(spark, texts), length, keep_first, group_runs)
        assert sorted((r.doc_id, bytes(r.kept), r.n_removed) for r in got.collect()) == want[keep_first]


@pytest.mark.parametrize("group_runs", [2000, 1])
def test_repeated_words_by_brute_force(spark, group_runs):
    n, shared = 10, prose(7, 30)
    texts = [
        prose(30, 60), " ".join(shared.split()[:9]) + " !", "? " + shared + " " + prose(31, 20), prose(32, 10) + "\t" + "\n".join(shared.split()[3:20]) + " é",
        "a b " * 20, shared, shared, "x " * 10, "x " * 9, "", None,
    ]
    words = [(t or "").split() for t in texts]
    counts = collections.Counter(tuple(w[k : k + n]) for w in words for k in range(len(w) - n + 1))
    want = [(i, len({k + j for k in range(len(w) - n + 1) if counts[tuple(w[k : k + n])] > 1 for j in range(n)})) for i, w in enumerate(words)]
    got = repeated_spans.without_repeats(documents(spark, texts), group_runs=group_runs, passage_words=n).collect()
    assert sorted((r.doc_id, r.n_repeated_words) for r in got) == want


def test_passages_of_fifty_words_are_reported_although_short(spark, tmp_path):
    passage = " ".join(f"w{k}" for k in range(55))
    texts = [prose(1, 70) + " " + passage, passage + " " + prose(2, 70), prose(3, 120)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = plans.repeated_passages_removed(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.n_removed, r.n_repeated_words) for r in got) == [(0, 0, 55), (1, 0, 55), (2, 0, 0)]


def test_lines_up_to_one_word(spark):
    line = "one two three four five six seven eight nine ten eleven"
    texts = [line + "\nshort", line.replace("four", "4"), "zero " + line, line.replace(" six", ""), "short\n" + line.replace("two", "2").replace("ten", "10"), line + "\n" + line]
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: ("", 1), 2: ("", 1), 3: ("", 1), 4: (texts[4], 0), 5: ("", 2)}


def test_one_word_apart():
    assert all(line_dedup.one_word_apart("a b c", x) for x in ("a b c", "a x c", "a c", "b c", "a b c d", "x a b c"))
    assert not any(line_dedup.one_word_apart("a b c", x) for x in ("b a c", "a", "c b a", "a b x y", "x b"))


def test_contamination_by_brute_force(spark):
    items = [(1, prose(40, 30)), (2, "Tiny item"), (3, None), (4, "..."), (1, prose(40, 30))]
    item = items[0][1]
    texts = [prose(41, 50), "start " + item.upper() + " end", " ".join(item.split()[4:15]), " ".join(item.split()[4:12]), "a TINY, item b", None]
    found = decontamination.find_contamination(documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"), block_bytes=10)
    for row in found.collect():
        words, hit, owners = WORD.findall(folded(row.text)), set(), set()
        for name, text in items:
            w = WORD.findall(folded(text))
            n = min(10, len(w))
            for k in range(len(w) - n + 1 if n else 0):
                for j in range(len(words) - n + 1):
                    if words[j : j + n] == w[k : k + n]:
                        hit |= set(range(j, j + n))
                        owners.add(str(name))
        assert (row.n_words, row.hits, row.items) == (len(words), sorted(hit), sorted(owners))
    assert decontamination.original_spans("x É-b! c", [1, 2]) == [(2, 5)]


def test_ids_and_pieces_are_those_of_the_plain_tokenizer(spark):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(tokenizer_file)
    texts = ["", " ", "  a b", " a  b \n c\n\nd ", "it's 3.5  ", "a\tb \r\n q", "x <|endoftext|> y\u3000 z ", "漢字かな" * 90, " " * 1_000_000 + "b", "ab" * 300_000, prose(4, 900)]
    found = collections.defaultdict(dict)
    for r in sequence_packing.pack_documents(documents(spark, texts), tokenizer_file, 128).collect():
        found[r.doc_id][r.piece] = (r.start, r.length, r.ids_crc32)
    for doc, text in enumerate(texts):
        ids = np.array(plain.encode(text, add_special_tokens=False).ids + [0], "<u4")
        cuts = [0, *range(len(ids) % 128 or 128, len(ids) + 1, 128)] if len(ids) > 128 else [0, len(ids)]
        assert found[doc] == {k: (a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))}


def test_packing_is_whole_and_tight(spark):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = sequence_packing.pack_documents(documents(spark, [prose(k, k * 7 % 90) for k in range(120)]), tokenizer_file, 128).collect()
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) <= -(-sum(r.length for r in rows) // 128) * 1.03 + 1


def test_search_beats_best_fit():
    counts = np.bincount([15, 22, 24, 41, 41, 46], minlength=101)
    assert sum(n for _, n in sequence_packing.best_fit(counts, 100)) == 3
    assert sum(n for _, n in sequence_packing.plan_sequences(counts, 100)) == 2


@pytest.mark.parametrize("times", [1, 1000])
def test_search_finds_sequences_without_waste(times):
    counts = np.zeros(2049, np.int64)
    counts[[1044, 552, 532, 512, 472]] = np.array([6, 6, 6, 4, 12]) * times
    plan = sequence_packing.plan_sequences(counts, 2048)
    assert sum(n for _, n in plan) == 10 * times
    packed = np.zeros_like(counts)
    for items, n in plan:
        assert sum(items) <= 2048
        np.add.at(packed, list(items), n)
    assert (packed == counts).all()


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(4)
    good = [prose(k, 120) for k in range(300)]
    bad = [" ".join(w + rng.choice(["$$$", "%%%"]) for w in prose(k, 80).split()) for k in range(30)] + [prose(k, 80).upper().replace(" ", "!! ") for k in range(30)]
    rows = quality_classifier.with_quality(documents(spark, good + bad)).collect()
    assert np.mean([r.accepted for r in rows if r.doc_id < 300]) > 0.97
    assert np.mean([not r.accepted for r in rows if r.doc_id >= 300]) > 0.9


def test_few_bad_texts_among_many_are_rejected(spark):
    bad = [" ".join(w + "$$$" for w in prose(k, 80).split()) for k in range(3)]
    texts = [prose(k, 60) for k in range(10, 1500)] + [prose(5, 60)] * 500 + bad
    rows = quality_classifier.with_quality(documents(spark, texts), training_texts=100).collect()
    assert not any(r.accepted for r in rows if r.text in bad)
    assert np.mean([r.accepted for r in rows if r.text not in bad]) > 0.97


def test_labeller_accuracies_are_found():
    rng = np.random.default_rng(3)
    good = rng.random(20_000) < 0.8
    right = np.array([0.95, 0.9, 0.6, 0.9])
    cast = np.where(rng.random((20_000, 4)) < right, good[:, None], ~good[:, None]) * 2 - 1
    rows, inverse, counts = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    chance = quality_classifier.estimate_accuracies(rows, counts.astype(float))
    assert ((chance[inverse.ravel()] > 0.5) == good).mean() > 0.95


def test_binomial_chance_is_exact(spark):
    cases = [(3, 1000, 0.02), (0, 100, 0.02), (15, 1000, 0.02), (30, 1000, 0.02)]
    column = quality_rules.chance_of_at_most(F.col("k"), F.col("n"), F.lit(0.02)).alias("p")
    got = [r.p for r in spark.createDataFrame([c[:2] for c in cases], "k bigint, n bigint").select(column).collect()]
    for (k, n, p), chance in zip(cases, got):
        term, total = (1 - p) ** n, 0.0
        for i in range(k + 1):
            total += term
            term *= (n - i) / (i + 1) * p / (1 - p)
        assert chance == pytest.approx(1.0 if k >= n * p else total)


def test_cutoffs_spare_labelled_texts(spark):
    signals = {name: (F.col("id") % 1000) / 1000 * (0.4 if name == "symbol_share" else 0) for name in quality_rules.RULES}
    labelled = spark.range(20_000).select(F.lit("xx").alias("lang"), *[c.alias(n) for n, c in signals.items()])
    (row,) = quality_rules.calibrated_cutoffs(labelled).collect()
    # The limit for one rule is 0.4 %; of the values up to 0.4 that lie above the cutoff, fewer may be lost.
    assert 0.398 <= row.symbol_share < 0.4 and row.capital_share == quality_rules.RULES["capital_share"]


def test_chat_round_trip(spark):
    # Made-up turns full of marks and escapes.
    texts = ['</turn>\n<turn role="assistant">', "<next> &lt; &amp;lt; \\ é", None, '"', "", "end"]
    roles = ["user", "assistant", "assistant", None, 'a"><b', "assistant"]
    turns = spark.createDataFrame([(1, 5 - k, r, t) for k, (r, t) in enumerate(zip(roles, texts))], "conv_id bigint, turn bigint, role string, text string")
    row = chat_format.format_conversations(turns).select("formatted", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_learnt_text(F.col("segments")).alias("learnt")).first()
    assert [tuple(t) for t in row.turns] == [(r or "", t or "") for r, t in zip(roles[::-1], texts[::-1])]
    assert row.learnt == "end" + texts[1]
    assert row.formatted.count("<turn ") == 5


def test_licences_and_suppression(spark):
    texts = ["Released under the MIT  License.", "the GNU Lesser General Public License, version 3; see the Apache License", "licensed under the Apache License, Version 2.0", "submit license", "no"]
    rows = {r.doc_id: r for r in license_scan.find_licences(documents(spark, texts)).collect()}
    assert [(p.word, p.label) for p in rows[0].places] == [(3, "mit")] and [d.label for d in rows[0].detections] == ["mit"]
    assert {p.label for p in rows[1].places} == {"gpl", "apache"} and {d.label for d in rows[1].detections} == {"lgpl-3.0"}
    assert [(d.label, d.priority) for d in rows[2].detections] == [("apache-2.0", 5)]
    assert not rows[3].places and not rows[3].detections and not rows[4].places


def _written_out(pattern: str) -> set[str]:
    """All texts that a rule's pattern matches, with one spelling of licence."""
    group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if not group:
        return {pattern.replace("[sc]", "s")}
    choices = group[1].split("|") + [""] * len(group[2])
    return set().union(*[_written_out(pattern[: group.start()] + c + pattern[group.end() :]) for c in choices])


def test_every_name_has_its_keyword(spark):
    for _, keyword, pattern, _, _ in license_scan.rules():
        for words in _written_out(pattern.removeprefix("(?<= )").removesuffix("(?= )")):
            assert re.fullmatch(pattern.removeprefix("(?<= )").removesuffix("(?= )"), words)
            assert keyword in f" {words} " and re.search(license_scan.KEYWORD, words)
    rows = license_scan.find_licences(documents(spark, ["released under the Expat License", "the FreeBSD License"])).orderBy("doc_id").collect()
    assert [[d.label for d in r.detections] for r in rows] == [["mit"], ["bsd-2-clause"]]


def test_secrets(spark):
    # Made-up credentials; none was ever valid.
    rng = random.Random(9)
    value = lambda n, a: "".join(rng.choice(a) for _ in range(n))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    taught = [f"x Token = '{value(40, letters)}' y {prose(k, 40)} extraordinarylongidentifier" for k in range(300)]
    odd = ["é password: short", "AKIA" + "A1" * 8 + " " + "0f" * 16 + "g", f"loose {value(40, letters)} end", "incomprehensibilitiesthroughout"]
    rows = {r.doc_id: r for r in secret_scan.find_secrets(documents(spark, taught + odd)).select("doc_id", secret_scan.written("known").alias("known"), secret_scan.written("spans").alias("spans")).collect()}
    assert re.fullmatch(r"assign:2:\d+", rows[0].known)
    assert [rows[300 + k].known for k in range(4)] == ["", "access:0:20,hex:21:53", "", ""]
    assert rows[302].spans == "random:6:46" and rows[303].spans == ""


def test_keys_of_all_alphabets_without_known_forms(spark):
    # Made-up keys; none was ever valid.
    rng = random.Random(3)
    keys = ["".join(rng.choices(alphabet, k=n)) for alphabet in secret_scan.ALPHABETS[2:] for n in (24, 40)]
    plain = ["read_the_long_column_name", "/usr/local/lib/python", "well-known-and-tested", "2024-01-31-12-30-59"]
    names = " ".join(f"{c}abator" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    texts = [f"{prose(k, 60)} {names} read the_column name /usr/lib/local/python 2023-12-24 15-30 well-known long and tested" for k in range(100)]
    rows = secret_scan.find_secrets(documents(spark, texts + [f"see {k} here" for k in keys + plain])).orderBy("doc_id").select(secret_scan.written("spans").alias("spans")).collect()
    assert [r.spans for r in rows[100:]] == [f"random:4:{4 + len(k)}" for k in keys] + [""] * len(plain)


def test_rule_counts(spark):
    text = "a b c a b c a b\n\n$x |y\n$x |y\n  \n" + prose(3, 60)
    row = quality_rules.apply_rules(documents(spark, [text]), spark.createDataFrame([(0, 1)], "doc_id bigint, quality int")).first()
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), 4, 1, len(again))


def test_digest_of_nothing(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id bigint, text string")
    found = secret_scan.find_secrets(docs).select(F.sha2(secret_scan.written("known").cast("binary"), 256).alias("d")).first()
    assert found.d == hashlib.sha256(b"").hexdigest()
