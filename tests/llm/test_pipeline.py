"""The stages from documents to training samples. All texts are made up for the tests."""

import pytest

import corpus_pipeline as P
from paddock.llm.store import written

LONG = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"other{i}" for i in range(60))


@pytest.mark.parametrize("stored", [True, False])
def test_one_row_of_each_group_of_copies_stays_whole(spark, stored):
    rows = [(1, LONG), (1, LONG), (None, LONG), (2, LONG + " end"), (None, OTHER), (None, OTHER), (3, "short"), (3, "text"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = written(P.drop_near_copies(spark, written(docs, "documents") if stored else docs, ""), "kept")
    expected = [(1, LONG), (3, "short"), (3, "text"), (4, None), (None, OTHER)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)
    cut = P.cut_repeats(spark, kept.selectExpr("*", "0L AS n_chars"), "").select("doc_id", "text")
    assert sorted(map(tuple, cut.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("value", ["0", "NULL"])
def test_stages_decide_by_their_own_results_not_by_columns_of_the_input(spark, tmp_path, value):
    """Columns of the input that have the names of results change nothing, and stay as they are."""
    texts = [f"You {'awful grumbler' if i % 2 else 'kind reader'} number {i}." for i in range(40)]
    plain = spark.createDataFrame([(i, t, "ab"[i % 4 // 2]) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    repeats = spark.createDataFrame([(1, LONG + " a b", "a"), (2, "c " + LONG, "a"), (3, LONG, "b"), (4, OTHER, "b")], plain.schema)
    for stage, docs, names in [(P.drop_toxic, plain, ["toxicity"]), (P.cut_repeats, repeats, ["n_words", "n_removed", "kept_text"]),
                               (P.mix_sources, plain, ["copies", "copy", "size"])]:
        clashing = docs.selectExpr("*", *(f"{value} AS {n}" for n in names))
        got, expected = stage(spark, clashing, str(tmp_path)), stage(spark, docs, str(tmp_path))
        rows = sorted(map(tuple, got.select(*docs.columns).collect()))
        assert rows == sorted(map(tuple, expected.collect())) and rows
        assert got.columns == clashing.columns
        assert {tuple(r) for r in got.select(*names).collect()} == {tuple(r) for r in clashing.select(*names).collect()}


def test_each_copy_of_a_document_gets_segmentations_of_its_own(spark):
    docs = spark.createDataFrame([(1, LONG)] * 3 + [(2, OTHER), (None, OTHER), (None, LONG)], "doc_id long, text string")
    rows = P.encode(spark, docs.repartition(3), "").collect()
    assert sorted((r.doc_id or 0, r["sample"]) for r in rows) == [(0, 1), (0, 1), (0, 2), (0, 2), *((1, n) for n in range(1, 7)), (2, 1), (2, 2)]
    assert len({(r.doc_id, *r.pieces) for r in rows}) == len(rows)
