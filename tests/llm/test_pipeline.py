import pytest

import corpus_pipeline
from lapledger.llm.queries import read_labels, read_table
from lapledger.scratch import materialize
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import text_of, with_clashes

SCHEMA = "doc_id long, text string, lang string"
BENCHMARK_ITEM = text_of(500, 25)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    positive_labels = [(doc_id, 1) for doc_id in (*range(30), 60, 61)]
    negative_labels = [(doc_id, 0) for doc_id in (*range(30, 50), 62)]
    make_dataframe(
        spark,
        "doc_id long, quality int",
        [*positive_labels, *negative_labels, (None, 0), (70, None)],
    ).write.parquet(f"{tmp_path}/labels.parquet")
    make_dataframe(
        spark, "item_id long, text string", [(1, BENCHMARK_ITEM), (None, None)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    rows = [(i, text_of(i, 60 + i), "aa") for i in range(30)] + [
        (i, "BUY!! " * i, "aa") for i in range(30, 50)
    ]
    rows += [(i, text_of(i, 70, letters="0123456789"), None) for i in (60, 61)]
    rows += [
        (70, rows[0][1], "aa"),
        (71, rows[1][1] + " more", "aa"),
        (72, f"{text_of(72, 60)} {BENCHMARK_ITEM}", "aa"),
    ]
    rows += [
        (80, text_of(80, 70), None),
        (81, text_of(81, 50_000), "aa"),
        rows[2],
        (None, text_of(82, 70), "aa"),
    ]
    dropped_ids = {
        "quality": set(range(30, 50)),
        "language": {60, 61},
        "near_duplicates": {70, 71},
        "decontamination": {72},
        "bpe": set(),
    }
    docs_df = input_df = with_clashes(make_dataframe(spark, SCHEMA, rows))
    for name, stage in corpus_pipeline.FILTER_STAGES:
        assert docs_df.columns == input_df.columns
        rows_before, docs_df = collect_sorted_rows(docs_df, "doc_id"), materialize(
            stage(spark, docs_df, folder)
        )
        assert collect_sorted_rows(docs_df, "doc_id") == [
            row for row in rows_before if row[0] not in dropped_ids[name]
        ], name
    assert docs_df.where("NOT lossless OR n_tokens = 0").isEmpty()


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.FILTER_STAGES,
    ids=dict(corpus_pipeline.FILTER_STAGES),
)
def test_stages_handle_empty_texts_and_empty_tables(spark, folder, name, stage):
    docs_df = make_dataframe(
        spark, SCHEMA, [(62, None, None), (63, "", "aa"), (64, "word", "aa")]
    )
    assert stage(spark, docs_df, folder).count() == {"quality": 0, "language": 1}.get(
        name, 3
    )
    assert (
        collect_sorted_rows(stage(spark, make_dataframe(spark, SCHEMA, []), folder))
        == []
    )


def test_pipeline_keeps_most_high_quality_and_no_low_quality_documents(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.001")
    output_df = corpus_pipeline.run(spark, dataset_dir).join(
        read_table(spark, dataset_dir, "documents"), "doc_id"
    )
    labeled_pdf = (
        read_labels(spark, dataset_dir, "quality")
        .join(output_df, "doc_id", "left")
        .toPandas()
    )
    assert labeled_pdf.text.notna().groupby(labeled_pdf.label).mean().tolist() == [
        0,
        pytest.approx(0.9, abs=0.1),
    ]
    assert output_df.count() == output_df.select("text").distinct().count()
