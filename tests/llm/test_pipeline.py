"""Each stage of the corpus pipeline on odd rows that the tests make up."""

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

PROSE = "The river runs slowly past the old mill, and in the evening the children walk home along its bank. " * 3


@pytest.fixture
def odd(spark):
    other = "A quiet harbour lies behind the hills where many small boats wait for the morning tide to carry them out. "
    rows = [(0, PROSE), (0, PROSE), (1, PROSE), (2, other), (3, None), (4, ""), (5, "½ ² 7"), (None, other)]
    return spark.createDataFrame([(i, t, "en", None if i == 2 else "s", 7, True, "x") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, score int, kept boolean, slot string")


@pytest.mark.parametrize("stage", [f for _, f in pipeline.STAGES[:4]], ids=[n for n, _ in pipeline.STAGES[:4]])
def test_columns_stay_and_empty_tables_stay_empty(spark, odd, stage):
    out = stage(spark, odd, "")
    assert out.schema.simpleString() == odd.schema.simpleString()
    assert {(r["score"], r["kept"], r["slot"]) for r in out.collect()} <= {(7, True, "x")}
    assert stage(spark, odd.limit(0), "").isEmpty()


def test_one_row_of_similar_documents_stays(spark, odd):
    out = pipeline.keep_one_of_similar(spark, odd, "")
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in out.collect()) == [(False, i) for i in (0, 2, 3, 4, 5)] + [(True, None)]


def test_texts_without_letters_have_no_language(spark, odd):
    assert {r["doc_id"] for r in pipeline.keep_known_languages(spark, odd, "").collect()} == {0, 1, 2, None}


def test_mixing_keeps_every_row(spark, odd):
    assert pipeline.mix(spark, odd, "").count() == odd.count()
