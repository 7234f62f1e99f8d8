"""Every stage of the corpus pipeline on made-up documents with NULLs, empty texts and repeated rows."""

from __future__ import annotations

import corpus_pipeline as stages
from tests.llm.corpus import prose

LINES = [" ".join(f"{name}{k}" for k in range(14)) for name in ("red", "green", "blue")]


def _documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", None if text is None else len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")


def _kept(found, docs) -> list[tuple]:
    assert found.columns == docs.columns
    return sorted(((r.doc_id, r.text, r.n_chars) for r in found.collect()), key=repr)


def test_texts_without_words_are_rejected(spark):
    docs = _documents(spark, [(1, None), (2, ""), (3, " \n"), (4, prose(1, 200)), (4, prose(1, 200))])
    kept = [r[0] for r in _kept(stages.accept_quality(spark, docs, ""), docs)]
    assert kept in ([], [4, 4])


def test_repeated_lines_go_and_so_do_documents_of_nothing_else(spark):
    red, green, blue = LINES
    docs = _documents(spark, [(1, f"{red}\n{green}"), (2, f"{blue}\n{red}"), (3, red), (4, None), (5, ""), (6, "short")])
    kept = {i: (text, n) for i, text, n in _kept(stages.drop_repeated_lines(spark, docs, ""), docs)}
    assert set(kept) == {1, 2, 4, 5, 6}
    assert kept[1][0] == f"{red}\n{green}" and kept[2][0].strip() == blue and kept[4] == (None, None)
    assert all(n == len(text) for text, n in kept.values() if text is not None)


def test_one_near_duplicate_stays(spark):
    text = prose(2, 300)
    docs = _documents(spark, [(7, text), (3, text + " and more"), (9, text), (9, text), (1, None), (2, None), (5, ""), (4, ""), (8, prose(3, 300))])
    assert [r[0] for r in _kept(stages.drop_near_duplicates(spark, docs, ""), docs)] == [1, 2, 3, 4, 8]


def test_documents_with_benchmark_passages_go(spark, tmp_path):
    spark.createDataFrame([(1, LINES[0]), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = _documents(spark, [(1, f"before {LINES[0].upper()} after"), (2, LINES[1]), (2, LINES[1]), (3, None), (4, "")])
    assert [r[0] for r in _kept(stages.drop_contaminated(spark, docs, str(tmp_path)), docs)] == [2, 2, 3, 4]


def test_every_row_is_packed(spark):
    docs = _documents(spark, [(1, None), (2, ""), (3, LINES[0]), (3, LINES[0])])
    pieces = stages.pack(spark, docs, "").collect()
    assert sorted((r.doc_id, r.piece) for r in pieces) == [(1, 0), (2, 0), (3, 0), (3, 0)]
    assert {r.length for r in pieces if r.doc_id < 3} == {1}
    assert len({r.sequence_id for r in pieces}) == 1
