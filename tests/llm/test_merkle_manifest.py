"""The manifest against a tree built by hand, and what it says of changed documents."""

from __future__ import annotations

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from tabulae.llm.merkle_manifest import check_documents, folded, leaf_digest, proof_digest, with_proofs

DOCUMENT = "doc_id bigint, source string, lang string, n_chars bigint, text string, leaf string, path int"


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _climb(nodes: list[tuple[str, list]], proofs: dict) -> tuple[str, list]:
    """Hash three neighbours at a time up to one node (digest, leaves below it)."""
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf] += "".join(d for j, (d, _) in enumerate(run) if j != k)
        nodes = [(_sha(*(d for d, _ in run)), [x for _, below in run for x in below]) for run in runs]
    return nodes[0]


def _expected(rows: list[tuple]) -> dict:
    leaves, proofs, tops, found = {r[0]: _leaf(*r[:5]) for r in rows}, {r[0]: "" for r in rows}, [], {}
    rank = lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])
    for _, group in itertools.groupby(sorted(rows, key=rank), key=lambda r: r[1]):
        tops.append(_climb([(leaves[r[0]], [r[0]]) for r in group], proofs))
        found |= {doc: tops[-1][0] for doc in tops[-1][1]}
    root = _climb(tops, proofs)[0]
    return {doc: (leaves[doc], found[doc], root, _sha(proofs[doc])) for doc in leaves}


def _documents(sizes: dict) -> list[tuple]:
    ids = itertools.count(-3)
    return [(i, s, None if i % 5 == 0 else "xx", i % 7, None if i % 11 == 0 else "" if i % 13 == 0 else f"line {i}\nñ", "own", i) for s, n in sizes.items() for _ in range(n) for i in [next(ids)]]


@pytest.mark.parametrize("sizes", [{"only": 1}, {"b": 1, None: 2, "B": 3, "é": 4}, {"hot": 300, **{f"s{k}": k for k in range(1, 11)}}], ids=["one", "few", "hot"])
def test_tree_and_proofs(spark, sizes):
    rows = _documents(sizes)
    documents = spark.createDataFrame(rows, DOCUMENT).repartition(5)
    found = check_documents(documents.withColumn("found_text", F.col("text")), "found_text")
    got = {r[0]: tuple(r[1:5]) for r in found.select("doc_id", "leaf", "subroot", "root", proof_digest("proof")).collect()}
    assert got == _expected(rows)
    assert found.where("verified").count() == len(rows)


def test_changed_texts_fail_and_others_do_not(spark):
    documents = spark.createDataFrame(_documents({"a": 40, "b": 7}), DOCUMENT)
    # Texts changed on purpose for this test.
    changed = F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = check_documents(documents.withColumn("found_text", changed), "found_text").collect()
    assert {r.doc_id for r in found if not r.verified} == {r[0] for r in _documents({"a": 40, "b": 7}) if r[0] % 3 == 0 and r[4] is not None}
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_repeated_rows_and_taken_names(spark):
    rows = spark.createDataFrame([(1, "a", "x", 0)] * 5 + [(None, None, None, 1)], "doc_id int, source string, manifest string, node int")
    leaves = rows.withColumn("leaf", leaf_digest("doc_id", "manifest"))
    found = with_proofs(leaves, "source", ["doc_id"], "leaf")
    assert found.columns == [*leaves.columns, "manifest_"] and found.count() == 6
    assert found.where(folded("leaf", "manifest_.proof") == F.col("manifest_.root")).count() == 6
    empty = with_proofs(leaves.limit(0), "source", ["doc_id"], "leaf")
    assert empty.count() == 0 and empty.columns == found.columns
