import re
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from lapledger.llm import jaccard, queries
from lapledger.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    run_library_sql,
    text_of,
)


def reference_shingle_sets(texts: list[str | None], size: int) -> list[set]:
    tokenized_texts = [
        re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        for text in texts
    ]
    return [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in tokenized_texts
    ]


def reference_similar_pairs(sets: list[set], threshold: Fraction) -> list[tuple]:
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    scored_pairs = (
        (a, b, Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap))
        for a, b, overlap in pairs
        if overlap
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= threshold
    ]


def reference_components(
    texts: list[str | None], size: int, threshold: Fraction
) -> list[tuple]:
    sets, component_ids = reference_shingle_sets(texts, size), list(range(len(texts)))
    for a, b, _ in reference_similar_pairs(sets, threshold):
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            min_id if label == max_id else label for label in component_ids
        ]
    return list(zip(range(len(texts)), map(len, sets), component_ids))


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate chain- and star-shaped clusters near the similarity threshold, some sharing a boilerplate prefix."""
    rng, texts = Random(seed), []
    for cluster_id in range(25):
        variants = [
            generate_words(0, 50) * (cluster_id % 3 == 0)
            + generate_words(cluster_id + 1, rng.randint(3, 90))
        ]
        for _ in range(rng.randint(1, 24)):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 2)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 2)] = generate_words(
                    rng.randrange(9), rng.randint(0, 2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "threshold", "pivots"), [(4, "0.85", 2), (2, "0.5", 2), (5, "0.8", 0)]
)
def test_components_match_brute_force(spark, monkeypatch, size, threshold, pivots):
    monkeypatch.setattr(jaccard, "_PIVOTS_TRIED", pivots)
    monkeypatch.setattr(jaccard, "_BLOCK_ROWS", 3)
    monkeypatch.setattr(jaccard, "_FIRST_EXPANSION", 1 + 30 * pivots)
    long_text = text_of(77, 60_000)
    texts = [
        *generate_near_duplicates(size),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Aa É",
        "aA\tÉ ",
        "aa é",
        long_text,
        f"{long_text} and more",
    ]
    components_df = jaccard_components(
        documents(spark, enumerate(texts)), size, float(threshold)
    )
    assert collect_sorted_rows(components_df) == reference_components(
        texts, size, Fraction(threshold)
    )


def test_links_match_brute_force_over_distinct_shingle_sets(spark):
    texts = [*generate_near_duplicates(0), None, ""]
    sets = reference_shingle_sets(texts, 3)
    original_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    pairs_df, originals_df = jaccard_links(documents(spark, enumerate(texts)), 3, 0.7)
    assert collect_sorted_rows(originals_df, "doc_id", "original_id") == list(
        enumerate(original_ids)
    )
    assert collect_sorted_rows(pairs_df) == [
        link
        for link in reference_similar_pairs(sets, Fraction(7, 10))
        if set(link[:2]) <= set(original_ids)
    ]


def test_threshold_is_inclusive_and_duplicate_or_null_ids_are_handled(spark):
    words = [f"w{i}" for i in range(40)]
    other_words = [f"x{i}" for i in range(40)]
    rows = [
        (1, words[:20]),
        (2, words[:17]),
        (2, words[:17]),
        (3, other_words[:20]),
        (4, other_words[:16]),
        (None, words[:20]),
    ]
    rows += [(5, other_words[:20]), (5, words[25:])]
    docs_df = documents(
        spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows]
    )
    deduplicated_df = drop_near_duplicates(docs_df, shingle_words=1, threshold=0.85)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(None,), (1,), (3,), (4,)]


def test_large_component_avoids_all_pairs_comparison(
    spark, like_a_cluster, monkeypatch
):
    original_verify = jaccard._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    base_words = generate_words(1, 200)
    variants = [
        " ".join([*base_words[: i % 200], f"edit{i}", *base_words[i % 200 + 1 :]])
        for i in range(1_000)
    ]
    components_df = jaccard_components(
        documents(spark, enumerate(variants + [variants[0]] * 1_000))
    )
    assert collect_sorted_rows(components_df.groupBy("component_id").count()) == [
        (0, 2_000)
    ]
    assert sum(pair_counts) < 5_000


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(jaccard_components(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    expected = run_library_sql(dataset_dir, "near_duplicate_classes", "documents")
    assert_same_rows(queries.near_duplicate_classes(spark, str(dataset_dir)), expected)
