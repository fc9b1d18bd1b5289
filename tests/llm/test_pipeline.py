"""The corpus pipeline on small tables, and what single stages keep."""

import pytest

from cinerank.llm.decontamination import drop_contaminated
from cinerank.llm.jaccard_join import keep_one_of_each_group
from cinerank.llm.substring_dedup import drop_repeated_passages

SCHEMA = "doc_id long, text string, _note string"


def words(name, n):
    return " ".join(f"{name}{k}" for k in range(n))


def test_one_of_each_group_stays(spark):
    near = words("a", 60) + " end"
    rows = [(5, words("a", 60), "x"), (3, near, "y"), (3, near, "y"), (3, words("b", 9), "same id"), (None, words("b", 9), "no id"),
            (7, None, ""), (8, " ", ""), (8, " ", ""), (None, "only", "")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "_note"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(3, near, "y"), (3, words("b", 9), "same id"), (7, None, ""), (8, " ", ""), (8, " ", ""), (None, "only", "")], key=str)


def test_passages_are_cut_and_spacing_stays(spark):
    shared = words("p", 20)
    rows = [(1, f"one\ntwo {shared}", "x"), (2, f"three\n\tfour {shared} five  six", "y"), (3, shared, "gone"), (4, None, ""), (5, "", "")]
    kept = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, kept.collect())) == [rows[0], (2, "three\n\tfour\nfive  six", "y"), rows[3], rows[4]]


def test_contaminated_documents_go(spark):
    rows = [(1, "x " + words("q", 12), ""), (2, words("q", 9), ""), (None, None, "")]
    bench = spark.createDataFrame([(1, words("Q", 12))], "item_id long, text string")
    assert sorted(map(tuple, drop_contaminated(spark.createDataFrame(rows, SCHEMA), bench).collect()), key=str) == sorted(rows[1:], key=str)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_pipeline(spark, data_root, tables):
    import corpus_pipeline
    docs = corpus_pipeline.run(spark, f"{data_root}/{tables}")
    before = spark.read.parquet(f"{data_root}/{tables}/documents.parquet").count()
    assert 0.3 * before < docs.count() < before
    assert docs.filter("not round_trip").count() == 0
