"""Cluster near-duplicate documents with a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

With shingles globally ordered by ascending frequency, two sets can only meet the similarity threshold if their
prefixes overlap. Sets with the same size and prefix have the same candidates, so they are collapsed into a
group. Group pairs are filtered by size and position, then expanded into member pairs and verified.

Three optimizations keep the cost well below quadratic without introducing false negatives:

* Identical sets are deduplicated before the join.
* A set whose prefix contains only shingles unique to that document is pruned early.
* Each group is first compared with a few pivot groups. That connects most of a large near-duplicate cluster,
  and the full join then skips pairs that are already in the same component. Very large groups are expanded
  incrementally, so a set is no longer compared with their members once it is in their component.

Shingles are compared by 64-bit hashes, and sets by 128-bit fingerprints.
"""

from fractions import Fraction
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_size,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lapledger.functions.arithmetic import single_bit_mask
from lapledger.llm.frames import join_by_id
from lapledger.llm.ragged import flag_changes, to_lists
from lapledger.llm.texts import (
    TextBuffer,
    hash_ngrams,
    tokenize_whitespace,
    map_text_column,
)
from lapledger.operators.components import connected_components
from lapledger.operators.joins import lookup_join
from lapledger.operators.ranking import last_per_key, top_per_group
from lapledger.scratch import materialize, shuffle_files_released

_PIVOTS_TRIED = 2

# Target rows per salted join key when splitting a shingle's postings or a group's members.
_BLOCK_ROWS = 256

# Approximate members expanded per group in the first iteration. Grows 32x per iteration until all are covered.
_FIRST_EXPANSION = 1_024

_BITMAP_WORDS = 8


def _build_shingle_sets(
    words_each: int, share: Fraction, strings: pa.Array
) -> pa.Array:
    words = tokenize_whitespace(TextBuffer.of(strings))
    shingles, offsets = hash_ngrams(words.hashes(), words.offsets, words_each)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_distinct = np.append(flag_changes(shingles), True)
    is_distinct[offsets] = True
    distinct_indices = np.flatnonzero(is_distinct[:-1])
    shingles, offsets = shingles[distinct_indices], np.searchsorted(
        distinct_indices, offsets
    )
    sampled_indices = np.flatnonzero(shingles <= int(share * (2**64 - 1)))
    fields = {
        "size": pa.array(np.diff(offsets)),
        "fingerprint": pa.array(
            [
                xxhash.xxh3_128_digest(doc_shingles)
                for doc_shingles in np.split(shingles, offsets[1:-1])
            ]
        ),
        "shingles": to_lists(
            shingles[sampled_indices].view(np.int64),
            np.searchsorted(sampled_indices, offsets),
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), fields.keys())


def _shingle_texts(
    texts: DataFrame, words_each: int, share: Fraction = Fraction(1)
) -> DataFrame:
    """Return each row's full-set ``size`` and ``fingerprint``, and its ``shingles`` in the lowest ``share`` of the hash range."""
    return_type = "struct<size: long, fingerprint: binary, shingles: array<long>>"
    shingle_set = map_text_column(
        "text", partial(_build_shingle_sets, words_each, share), return_type
    )
    return texts.select("doc_id", shingle_set.alias("set")).select("doc_id", "set.*")


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum overlap a set needs with any match: ``ceil(threshold * size)``."""
    return expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with sizes summing to ``total_size`` and ``overlap`` shared shingles meet the threshold."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _build_set_catalog(
    texts: DataFrame, words_each: int, threshold: Fraction
) -> DataFrame:
    """Return each document's ``size``, ``fingerprint`` and a ``linkable`` flag that is false if it cannot match.

    A document is pruned if it has enough unique shingles to fill its prefix. Sampling the same part of the
    hash range in all documents is enough to prune most of them. The rest go through the full join.
    """
    sample_fraction = min(
        Fraction(1), (1 - threshold) * Fraction(3, 2) + Fraction(1, 50)
    )
    sampled_sets = materialize(_shingle_texts(texts, words_each, sample_fraction))
    unique_counts = (
        sampled_sets.select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .where(col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    largest_set = F.max(struct("size", "fingerprint"))
    doc_sets = sampled_sets.groupBy("doc_id").agg(
        largest_set.alias("set"), F.count("*").alias("rows")
    )
    doc_stats = doc_sets.join(unique_counts, "doc_id", "left").select(
        "doc_id", "set.*", "rows", "own"
    )
    may_overlap = (col("rows") > 1) | (
        col("size") - zeroifnull("own") >= _min_overlap(threshold)
    )
    is_linkable = may_overlap & (col("size") > 0)
    return materialize(
        doc_stats.select("doc_id", "size", "fingerprint", is_linkable.alias("linkable"))
    )


def _build_prefix_records(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build a record per set with its ``shared`` shingles (rarest first), their ``prefix`` and its ``group``.

    Shingles unique to one set sort first and can't match, so they only shorten the prefix.
    """
    doc_shingles = sets.select("doc_id", "size", explode("shingles").alias("shingle"))
    frequencies = (
        doc_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    sorted_sets = (
        lookup_join(doc_shingles, frequencies, ["shingle"])
        .groupBy("doc_id", "size")
        .agg(
            sort_array(collect_list(struct("holders", "shingle")))["shingle"].alias(
                "shared"
            ),
            F.sum("holders").alias("company"),
        )
        .withColumn("n_shared", array_size("shared").cast("long"))
    )
    prefix_length = (col("n_shared") - _min_overlap(threshold) + 1).cast("int")
    with_prefix = sorted_sets.where(prefix_length > 0).withColumn(
        "prefix", F.slice("shared", 1, prefix_length)
    )
    return materialize(with_prefix.withColumn("group", xxhash64("size", "prefix")))


def _build_postings(groups: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one posting per group and prefix ``shingle``. ``left`` counts the shingles from that position onward."""
    exploded = groups.select(
        *extra_cols, "size", "n_shared", posexplode("prefix").alias("place", "shingle")
    )
    n_remaining = col("n_shared") - col("place")
    return exploded.select(
        "shingle", struct(*extra_cols, "size", n_remaining.alias("left")).alias("own")
    )


def _passes_size_position_filter(threshold: Fraction) -> Column:
    """Check whether ``own`` and ``other`` can meet the threshold, assuming this is their first common shingle."""
    return _meets_threshold(
        least("own.left", "other.left"), col("own.size") + col("other.size"), threshold
    )


def _find_likely_pairs(records: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set ``a`` with a few pivot sets ``b`` of higher centrality (mean shingle frequency).

    Members are paired with their group's leader, and leaders with the leaders that rank first for the most
    shingles in their prefix.
    """
    centrality = struct((col("company") / col("size")).alias("mean_holders"), "doc_id")
    groups = records.groupBy("group", "size", "n_shared", "prefix").agg(
        F.max(centrality).alias("leader")
    )
    postings = _build_postings(groups, "leader")
    votes = (
        lookup_join(
            postings,
            postings.groupBy("shingle").agg(F.max("own").alias("other")),
            ["shingle"],
        )
        .where(
            _passes_size_position_filter(threshold)
            & (col("own.leader") != col("other.leader"))
        )
        .groupBy(
            col("own.leader.doc_id").alias("a"), col("other.leader").alias("leader")
        )
        .count()
    )
    inter_group = top_per_group(
        votes, ["a"], [desc("count"), desc("leader")], _PIVOTS_TRIED
    ).select("a", "leader")
    intra_group = lookup_join(
        records.select("group", "doc_id"), groups.select("group", "leader"), ["group"]
    )
    pairs = inter_group.union(intra_group.select("doc_id", "leader")).withColumn(
        "b", col("leader.doc_id")
    )
    return pairs.where(col("a") != col("b"))


def _verified(pairs: DataFrame, records: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate pairs (``a``, ``b``) that meet the threshold, with their exact Jaccard ``similarity``."""
    for side in "ab":
        sets = records.select(
            col("doc_id").alias(side), struct("size", "shared").alias(f"set_{side}")
        )
        pairs = lookup_join(pairs, sets, [side])
    overlap = array_size(array_intersect("set_a.shared", "set_b.shared")).cast("long")
    total_size = col("set_a.size") + col("set_b.size")
    matches = pairs.where(_meets_threshold(overlap, total_size, threshold))
    return matches.withColumn("similarity", overlap / (total_size - overlap)).drop(
        "set_a", "set_b"
    )


def _seed_components(records: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's ``group`` and initial ``component``, found by following verified pivot edges for two hops."""
    edges = _verified(_find_likely_pairs(records, threshold), records, threshold)
    parents = materialize(
        edges.groupBy(col("a").alias("component")).agg(
            max_by("b", "leader").alias("next")
        )
    )
    return materialize(
        _relabel_components(
            _relabel_components(_init_singleton_components(records), parents), parents
        )
    )


def _init_singleton_components(records: DataFrame) -> DataFrame:
    return records.select("doc_id", "group", col("doc_id").alias("component"))


def _relabel_components(members: DataFrame, steps: DataFrame) -> DataFrame:
    """Replace each member's ``component`` with its ``next`` value in ``steps``, if there is one."""
    joined = lookup_join(members, steps, ["component"], "left")
    return joined.withColumn("component", coalesce("next", "component")).drop("next")


def _find_largest_component(df: DataFrame, key: str, component_col: str) -> DataFrame:
    """Return the ``largest`` component per key, its row count (``in_largest``) and the key's total ``rows``."""
    counts = df.groupBy(key, col(component_col).alias("component")).count()
    sort_key = when(col("component").isNotNull(), struct("count", "component"))
    return counts.groupBy(key).agg(
        F.max(sort_key)["component"].alias("largest"),
        zeroifnull(F.max(sort_key)["count"]).alias("in_largest"),
        F.sum("count").alias("rows"),
    )


def _split_by_largest_component(members: DataFrame) -> DataFrame:
    """Split each group into two subgroups (``half``): its largest component (``settled``) and all other members."""
    in_largest = col("component") == col("largest")
    return lookup_join(
        members, _find_largest_component(members, "group", "component"), ["group"]
    ).select(
        "doc_id",
        "component",
        struct("group", in_largest.alias("is_settled")).alias("half"),
        when(in_largest, col("component")).alias("settled"),
        when(in_largest, col("in_largest"))
        .otherwise(col("rows") - col("in_largest"))
        .alias("members"),
    )


def _block_count(count_col: str) -> Column:
    return ceil(col(count_col) / _BLOCK_ROWS)


def _explode_blocks(count_col: str) -> Column:
    return explode(sequence(lit(0), _block_count(count_col) - 1)).alias("block")


def _find_candidate_group_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find subgroup pairs that pass the filters and aren't known to share a component. ``own`` is the larger side."""
    subgroup_cols = ("half", "settled", "members")
    postings = _build_postings(
        members.select(*subgroup_cols, "size", "n_shared", "prefix").distinct(),
        *subgroup_cols,
    )
    unresolved_shingles = _find_largest_component(
        postings, "shingle", "own.settled"
    ).where(col("in_largest") < col("rows"))
    postings = materialize(lookup_join(postings, unresolved_shingles, ["shingle"]))

    # Exclude each shingle's largest component from the probe side so that it is never joined with itself.
    in_largest = coalesce(col("own.settled") == col("largest"), lit(False))
    index_side = postings.select(
        "shingle",
        "own",
        "largest",
        pmod("own.half.group", _block_count("rows")).alias("block"),
    )
    probe_side = postings.where(~in_largest).select(
        "shingle", col("own").alias("other"), _explode_blocks("rows")
    )
    left = struct("own.members", "own.half")
    right = struct("other.members", "other.half")
    is_canonical_pair = in_largest | (left >= right)
    larger = greatest(left, right)
    not_connected = coalesce(col("own.settled") != col("other.settled"), lit(True))
    return (
        index_side.join(probe_side, ["shingle", "block"])
        .where(
            _passes_size_position_filter(threshold) & not_connected & is_canonical_pair
        )
        .select(larger["half"], larger["members"], least(left, right)["half"])
        .toDF("own", "members", "other")
        .distinct()
    )


def _shingle_bitmap() -> Column:
    """Build an XOR bitmap of the shared shingles.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the size of
    the sets' symmetric difference.
    """

    def build_word(word_index: Column) -> Column:
        shingles = F.filter(
            "shared",
            lambda shingle: pmod(shiftright(shingle, 6), _BITMAP_WORDS) == word_index,
        )
        return aggregate(
            shingles,
            lit(0).cast("long"),
            lambda acc, shingle: acc.bitwiseXOR(single_bit_mask(shingle)),
        )

    return transform(sequence(lit(0), lit(_BITMAP_WORDS - 1)), build_word)


def _expand_group_pairs(
    group_pairs: DataFrame, members: DataFrame, threshold: Fraction, limit: int
) -> DataFrame:
    """Expand group pairs into member pairs that are in different components and pass the bitmap filter.

    Each subgroup on the ``own`` side is sampled down to about ``limit`` members.
    """
    subgroups = group_pairs.select(
        explode(array("own", "other")).alias("half")
    ).distinct()
    summary = struct(
        "doc_id", "component", "size", "n_shared", _shingle_bitmap().alias("bitmap")
    ).alias("summary")
    members = materialize(
        lookup_join(members, subgroups, ["half"]).select("half", "members", summary)
    )
    bucket = pmod(xxhash64("summary.doc_id"), "members")
    left = (
        members.where(bucket < limit)
        .select("half", "summary", bucket % _block_count("members"))
        .toDF("own", "a", "block")
    )
    right = (
        members.select("half", "summary").toDF("other", "b").join(group_pairs, "other")
    )

    hamming_distance = sum(
        bit_count(col("a.bitmap")[i].bitwiseXOR(col("b.bitmap")[i]))
        for i in range(_BITMAP_WORDS)
    )
    max_overlap = floor((col("a.n_shared") + col("b.n_shared") - hamming_distance) / 2)
    return (
        left.join(
            right.select("own", "other", "b", _explode_blocks("members")),
            ["own", "block"],
        )
        .where(col("a.component") != col("b.component"))
        .where((col("own") != col("other")) | (col("a.doc_id") < col("b.doc_id")))
        .where(_meets_threshold(max_overlap, col("a.size") + col("b.size"), threshold))
        .select("a.doc_id", "b.doc_id", "a.component", "b.component")
        .toDF("a", "b", "component_a", "component_b")
    )


def _compute_components(records: DataFrame, threshold: Fraction) -> DataFrame:
    """Map each set's ``doc_id`` to a ``component_id``, the smallest id in its connected component."""
    members = _seed_components(records, threshold)
    for limit in (_FIRST_EXPANSION * 32**iteration for iteration in count()):
        subgroup_members = materialize(_split_by_largest_component(members)).join(
            records, "doc_id"
        )
        group_pairs = materialize(
            _find_candidate_group_pairs(subgroup_members, threshold)
        )
        edges = _verified(
            _expand_group_pairs(group_pairs, subgroup_members, threshold, limit),
            records,
            threshold,
        )
        merged_components = connected_components(
            edges.select("component_a", "component_b").toDF("a", "b")
        )
        members = materialize(
            _relabel_components(members, merged_components.toDF("component", "next"))
        )
        if group_pairs.where(col("members") > limit).isEmpty():
            break
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(members, component_ids, ["component"]).select(
        "doc_id", "component_id"
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _prepare_records(
    documents: DataFrame, words_each: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical shingle sets and return an id mapping and the prefix records of the distinct sets.

    The mapping holds each document's ``n_shingles`` and ``original_id``, the smallest id with the same set.
    """
    if words_each < 1:
        raise ValueError("a shingle needs at least one word")
    texts = documents.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    catalog = _build_set_catalog(texts, words_each, threshold)
    originals = materialize(
        catalog.where("linkable")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("original_id"))
    )
    sets = _shingle_texts(
        join_by_id(texts, originals.select("original_id").toDF("doc_id"), "left_semi"),
        words_each,
    )
    sets = materialize(last_per_key(sets, ["doc_id"], ["size", "fingerprint"]))
    id_mapping = lookup_join(catalog, originals, ["fingerprint"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("original_id", "doc_id").alias("original_id"),
    )
    return id_mapping, _build_prefix_records(sets, threshold)


def jaccard_components(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its near-duplicate cluster.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's set holds the distinct n-grams
    of ``shingle_words`` words in its full ``text``, or a single shingle of all its words if it has fewer. Two
    documents are connected if their Jaccard similarity, as an exact fraction, is at least ``threshold``.

    A text that is null or has no words has an empty set and matches nothing. Rows with a null id are
    dropped. Rows with the same id are treated as one document, using the largest of their sets.
    """
    exact_threshold = _to_fraction(threshold)
    with shuffle_files_released(documents.sparkSession):
        id_mapping, records = _prepare_records(
            documents, shingle_words, exact_threshold
        )
        components = _compute_components(records, exact_threshold).withColumnRenamed(
            "doc_id", "original_id"
        )
    return lookup_join(id_mapping, components, ["original_id"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "original_id").alias("component_id"),
    )


class JaccardLinks(NamedTuple):
    """Result of ``jaccard_links``.

    ``pairs`` holds ids ``a`` < ``b`` with their ``similarity``. ``copies`` maps each ``doc_id`` to the
    ``original_id`` that represents it in ``pairs``.
    """

    pairs: DataFrame
    copies: DataFrame


def jaccard_links(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> JaccardLinks:
    """Find all near-duplicate pairs of distinct sets, as defined by ``jaccard_components``.

    Identical sets are represented by their smallest id. A cluster of n near duplicates can produce
    n * n / 2 pairs, so prefer ``jaccard_components`` unless the individual pairs are needed.
    """
    exact_threshold = _to_fraction(threshold)
    with shuffle_files_released(documents.sparkSession):
        id_mapping, records = _prepare_records(
            documents, shingle_words, exact_threshold
        )
        subgroup_members = materialize(
            _split_by_largest_component(_init_singleton_components(records))
        ).join(records, "doc_id")
        candidates = _expand_group_pairs(
            materialize(_find_candidate_group_pairs(subgroup_members, exact_threshold)),
            subgroup_members,
            exact_threshold,
            limit=2**62,
        )
    ordered_ids = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return JaccardLinks(
        _verified(candidates, records, exact_threshold).select(
            *ordered_ids, "similarity"
        ),
        id_mapping,
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with each cluster's smallest id, preserving all columns. Rows with a null id or no words are kept."""
    components = jaccard_components(documents, shingle_words, threshold)
    return join_by_id(
        documents,
        components.where(col("doc_id") != col("component_id")).select("doc_id"),
        "left_anti",
    )
