import math
from collections import Counter, defaultdict

import pytest

from lapledger.llm import queries
from lapledger.llm.language import JoinedLanguageModel, fit_language_model
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, to_string_array, text_of, with_clashes

# Three synthetic languages with overlapping alphabets.
LETTERS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "aeéñßkyz"}


def make_corpus(spark, rows):
    return with_clashes(
        make_dataframe(
            spark,
            "doc_id long, lang string, text string",
            [(i, *row) for i, row in enumerate(rows)],
        )
    )


def predict_languages(docs_df, model) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted_rows(
            model.identify(docs_df).select("row.doc_id", "found.*")
        )
    ]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length byte by byte using prediction by partial matching (escape method C, with exclusion)."""
    context_counts = defaultdict(Counter)
    for padded in (b"\xff" * order + sample.encode() for sample in training_texts):
        for pos in range(order, len(padded)):
            for length in range(order + 1):
                context_counts[padded[pos - length : pos]][padded[pos]] += 1

    bits, padded = 0.0, b"\xff" * order + text.encode()
    for pos in range(order, len(padded)):
        excluded = set()
        for length in range(order, -1, -1):
            counts = {
                byte: n
                for byte, n in context_counts[padded[pos - length : pos]].items()
                if byte not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(padded[pos], len(counts))
                    / (sum(counts.values()) + len(counts))
                )
            if padded[pos] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order):
    training_texts = {
        lang: [text_of(seed, 60, letters=letters) for seed in (1, 2, 2)]
        for lang, letters in LETTERS.items()
    }
    rows = [
        (lang, text)
        for lang, texts in training_texts.items()
        for text in [*texts, None, ""]
    ] + [(None, "unlabelled")]
    model = fit_language_model(make_corpus(spark, rows), order)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        text_of(9, 30, letters=letters) for letters in LETTERS.values()
    ]
    for actual, text in zip(model.code_lengths(to_string_array(texts)), texts):
        assert list(actual) == pytest.approx(
            [
                reference_code_length(training_texts[lang], text, order)
                for lang in LETTERS
            ]
        )


def test_model_over_max_entries_keeps_counts_in_table_and_scores_full_text(spark):
    rows = [
        (lang, text_of(1, 3_000, letters=letters)) for lang, letters in LETTERS.items()
    ]
    joined_model = fit_language_model(make_corpus(spark, rows), max_entries=2_400)
    in_memory_model = fit_language_model(make_corpus(spark, rows))
    assert isinstance(joined_model, JoinedLanguageModel)
    assert joined_model.counts.count() == sum(
        len(level.grams)
        for tree in in_memory_model.trees.values()
        for level in tree.levels
    )

    mixed_text = f"{text_of(2, 100_000, letters=LETTERS['aa'])} {text_of(3, 700_000, letters=LETTERS['bb'])}"
    texts = [text_of(4, 9, letters=LETTERS["cc"]), mixed_text, None, "", "12 ?! 🙂"]
    for model in (joined_model, in_memory_model):
        predictions = predict_languages(
            make_corpus(spark, [("aa", text) for text in texts]), model
        )
        assert [row[:2] for row in predictions[:2]] == [
            ("cc", pytest.approx(1)),
            ("bb", 1),
        ]
        assert predictions[2:] == [("und", 0, None)] * 3


@pytest.mark.parametrize("order, max_entries", [(3, 5_000), (3, 100), (0, 10)])
def test_rare_ngrams_are_scored_regardless_of_max_entries(spark, order, max_entries):
    training_texts = {
        lang: [
            text_of(1, 3_000, letters=letters, vocabulary=20),
            text_of(2, 5, letters=letters) + " 0x7f",
        ]
        for lang, letters in LETTERS.items()
    }
    rows = [(lang, text) for lang, texts in training_texts.items() for text in texts]
    model = fit_language_model(make_corpus(spark, rows), order, max_entries)
    assert isinstance(model, JoinedLanguageModel) == (max_entries < 5_000)

    texts = [rare_text for _, rare_text in training_texts.values()] + [
        "e",
        "e",
        "fe 0x7 🙂\x00",
        text_of(3, 30),
    ]
    for actual, text in zip(
        predict_languages(make_corpus(spark, [(None, text) for text in texts]), model),
        texts,
        strict=True,
    ):
        bits = {
            lang: reference_code_length(training_texts[lang], text, order)
            for lang in LETTERS
        }
        best_lang = min(bits, key=bits.get)
        score = 1 / sum(
            2 ** (bits[best_lang] - lang_bits) for lang_bits in bits.values()
        )
        assert actual == (
            best_lang,
            pytest.approx(score),
            pytest.approx(bits[best_lang] / len(text.encode())),
        )


@pytest.mark.parametrize("options", [{}, {"max_entries": 1}])
def test_ties_are_broken_alphabetically(spark, options):
    docs_df = make_corpus(spark, [("yy", "same"), ("xx", "same")])
    assert [
        row[:2]
        for row in predict_languages(docs_df, fit_language_model(docs_df, **options))
    ] == [("xx", 0.5)] * 2


@pytest.mark.parametrize("rows", [[], [(None, "words"), ("aa", None)]])
def test_predicts_undetermined_without_training_data(spark, rows):
    docs_df = make_corpus(spark, rows)
    assert predict_languages(docs_df, fit_language_model(docs_df)) == [
        ("und", 0, None)
    ] * len(rows)


def test_held_out_accuracy(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    held_out_df = queries.languages(spark, dataset_dir).where("held_out")
    predictions_pdf = held_out_df.join(
        queries.read_table(spark, dataset_dir, "documents").drop("text"), "doc_id"
    ).toPandas()
    assert (predictions_pdf.lang_pred == predictions_pdf.lang).mean() >= 0.97
