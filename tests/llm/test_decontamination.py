from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm import queries
from lapledger.llm.decontamination import (
    MatchThresholds,
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
    smith_waterman,
)
from lapledger.llm.ragged import lengths_to_offsets
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    text_of,
    with_clashes,
)

WORDS = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def benchmark(spark, rows):
    return with_clashes(make_dataframe(spark, "item_id long, text string", rows))


def reference_score(item: list, passage: list) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (1 if item_word == passage_word else -1),
                    prev_row[i + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


@given(st.lists(st.tuples(WORDS, WORDS), min_size=1, max_size=5))
@settings(deadline=None)
def test_batched_alignment_matches_reference(pairs):
    items, passages = zip(*sorted(pairs, key=lambda pair: -len(pair[0])))
    item_lengths, passage_lengths = (
        np.array([len(seq) for seq in sequences]) for sequences in (items, passages)
    )
    alignments = smith_waterman(
        np.concatenate(items),
        lengths_to_offsets(item_lengths),
        item_lengths,
        np.concatenate(passages),
        lengths_to_offsets(passage_lengths),
    )
    for item, passage, score, first, last in zip(items, passages, *alignments):
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[first : last + 1])
        )


def test_seeded_search_matches_brute_force_alignment(spark):
    rng = Random(0)
    items = [
        generate_words(seed, rng.randint(5, 40), vocabulary=25) for seed in range(10)
    ]
    texts = []
    for seed in range(100, 220):
        variant = list(rng.choice(items))
        for _ in range(rng.randint(0, len(variant) // 2)):
            pos = rng.randrange(len(variant))
            variant[pos : pos + rng.randint(0, 1)] = generate_words(
                seed + pos, rng.randint(0, 1), vocabulary=25
            )
        texts.append(
            generate_words(seed, seed % 50, vocabulary=25)
            + variant
            + generate_words(-seed, seed % 7, vocabulary=25)
        )

    min_scores = MatchThresholds().needed_scores(
        np.array([len(item) for item in items])
    )
    scores = [
        (doc_id, item_id, reference_score(item, text))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [row for row in scores if row[2] >= min_scores[row[1]]]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    assert 40 < len(expected) < len(texts)
    for block_bytes in (700, 2**20):
        matches_df = find_benchmark_matches(
            docs_df, benchmark_df, block_bytes=block_bytes
        )
        assert (
            collect_sorted_rows(matches_df.groupBy("doc_id", "item_id").max("score"))
            == expected
        )


def test_handles_edge_case_rows_and_widespread_contamination(spark):
    item = text_of(1, 20)
    reformatted = "“" + item.upper().replace(" ", ",\n") + "”"
    contaminated = [
        (1, f"{text_of(2, 400_000)} {item}"),
        (2, reformatted),
        (2, reformatted),
        (None, item),
    ]
    contaminated += [
        (doc_id, f"{text_of(doc_id, 5)} {item}") for doc_id in range(10, 30)
    ] + [(4, "too short an item")]
    clean = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (3, " ".join(reversed(item.split()))),
        (5, "too short an answer"),
    ]
    benchmark_df = benchmark(
        spark,
        [
            (7, item),
            (7, item),
            (8, item),
            (9, None),
            (None, ""),
            (10, "too short an item"),
        ],
    )
    docs_df = documents(spark, contaminated + clean)

    report = collect_sorted_rows(build_contamination_report(docs_df, benchmark_df))
    assert len(report) == len(contaminated + clean)
    assert {row[0] for row in report if row[1]} == {
        doc_id for doc_id, _ in contaminated
    }
    assert report[1] == (1, True, 7, 20, 1.0, 400_000, 400_019)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sorted(clean)


def test_short_items_require_full_match_and_chance_matches_are_logged(spark, caplog):
    items = {
        size: " ".join(f"w{size}x{pos}" for pos in range(size)) for size in range(1, 8)
    }
    contaminated = [
        (size, f"{text_of(size, 9)} {item.upper()}, {text_of(0, size - 1)}")
        for size, item in items.items()
    ]
    contaminated += [(doc_id, items[5]) for doc_id in range(10, 40)]
    clean = [
        (100, items[7].replace("w7x3", "other")),
        (101, f"{text_of(1, 500)} {'of the ' * 100}"),
    ]
    matches_df = find_benchmark_matches(
        documents(spark, contaminated + clean),
        benchmark(spark, [*items.items(), (50, "of the")]),
    )
    expected = [(size, size, 1.0, 9) for size in items] + [
        (doc_id, 5, 1.0, 0) for doc_id in range(10, 40)
    ]
    assert (
        collect_sorted_rows(matches_df, "doc_id", "item_id", "similarity", "first_word")
        == expected
    )
    assert (
        "1 short benchmark items occur by chance and mark no document: [50]"
        in caplog.text
    )


def test_eight_and_nine_word_items_match_with_one_substitution(spark):
    items = {size: generate_words(size, size) for size in (8, 9)}
    variants = [
        (size, [*item[:pos], "other", *item[pos + 1 :]])
        for size, item in items.items()
        for pos in range(size)
    ]
    docs_df = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, (_, words) in enumerate(variants)]
    )
    matches_df = find_benchmark_matches(
        docs_df,
        benchmark(spark, [(size, " ".join(item)) for size, item in items.items()]),
    )
    assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [
        (doc_id, size) for doc_id, (size, _) in enumerate(variants)
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, text_of(1, 20))]
    assert (
        collect_sorted_rows(
            build_contamination_report(documents(spark, []), benchmark(spark, rows))
        )
        == []
    )
    assert collect_sorted_rows(
        build_contamination_report(documents(spark, rows), benchmark(spark, [])),
        "contaminated",
    ) == [(False,)]


def test_query_flags_all_verbatim_matches_and_few_other_documents(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    items = [
        text
        for text, in collect_sorted_rows(
            queries.read_table(spark, dataset_dir, "benchmark"), "text"
        )
    ]
    doc_rows = collect_sorted_rows(
        queries.read_table(spark, dataset_dir, "documents"), "doc_id", "text"
    )
    verbatim_ids = {
        (doc_id,) for doc_id, text in doc_rows if any(item in text for item in items)
    }
    flagged_ids = set(
        collect_sorted_rows(
            queries.benchmark_contamination(spark, dataset_dir).where("contaminated"),
            "doc_id",
        )
    )
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids) < len(doc_rows) / 10
