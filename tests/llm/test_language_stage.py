from functools import partial

import pytest

import corpus_pipeline
from lapledger.llm.language import fit_language_model
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import text_of, with_clashes


@pytest.mark.parametrize("options", [{}, {"max_entries": 100}])
def test_keeps_short_text_with_rare_bytes_in_large_corpus(spark, monkeypatch, options):
    monkeypatch.setattr(
        corpus_pipeline, "fit_language_model", partial(fit_language_model, **options)
    )
    # The token and phone number are synthetic test data.
    rare_text = f"{text_of(0, 3, vocabulary=50)} 0x9F3A77C1E5 +1-555-0142"
    valid_texts = [
        rare_text,
        *(text_of(seed, 10_000, vocabulary=50) for seed in range(100)),
    ]
    rows = [(i, "aa", text) for i, text in enumerate(valid_texts)] + [
        (-1, None, "ЖЩЮЯ"),
        (-2, "aa", None),
    ]
    docs_df = with_clashes(
        make_dataframe(spark, "doc_id long, lang string, text string", rows)
    )
    docs_df = docs_df.withColumns(
        {name: docs_df["doc_id"] for name in ("row", "found", "number")}
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "found") == [
        (i, i) for i in range(len(valid_texts))
    ]
