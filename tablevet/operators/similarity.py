"""Fuzzy matching within a column: detect likely typos and cluster near-duplicate values."""

from __future__ import annotations

from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, explode_outer, expr, length

from tablevet.functions.matching import (
    GRAMS,
    PROJECTIONS,
    ROUTES,
    may_have_ngrams,
    may_have_projections,
    generate_term_signatures,
    find_similar_index_pairs,
    thresholded_similarity,
)
from tablevet.functions.packs import PACK_SCHEMA, PAIR_SCHEMA, close_terms, pack_terms
from tablevet.functions.text import has_digit
from tablevet.operators.graph import connected_components
from tablevet.operators.numbering import with_row_number
from tablevet.operators.values import count_spellings
from tablevet.settings import Settings
from tablevet.sources.base import COLUMN
from tablevet.support.frames import (
    with_columns,
    with_columns_no_inline,
    top_n_per_group,
    collect_sorted_sql,
    aggregate_by,
    estimate_num_partitions,
)
from tablevet.support.scratch import materialize

# Approximate slice sizes for comparing terms that share an n-gram or a projection, respectively.
_SLICE_SIZE = 256
_PACKED_SLICE_SIZE = 1 << 16
# Approximate number of route and projection signatures per task.
_BUCKET_SIZE = 1 << 20
# Buckets and slices are sized from a 1-in-N sample of terms, with a cap on the number of hot groups.
_PLANNING_SHARE = 256
_MAX_HOT_GROUPS = 100_000
_IS_TEXT_OR_CATEGORY = "profiled_role IN ('category', 'text')"
_LABEL_STRUCT_SQL = "struct(spelling, frequency, place)"


def _is_comparable(spelling: Column, settings: Settings) -> Column:
    """Exclude short values and values with digits, which can validly differ by one character."""
    return (length(spelling) >= settings.similar_min_length) & ~has_digit(spelling)


def find_label_typos(profiled_values: DataFrame, settings: Settings) -> DataFrame:
    """Find similar label pairs in category and text columns; the rarer label is the likely typo.

    A column found to exceed the vocabulary limit yields a single row with null labels.
    """
    labels = profiled_values.where(_IS_TEXT_OR_CATEGORY)
    find_pairs = (
        _find_all_label_pairs
        if settings.typo_vocabulary is None
        else _find_limited_label_pairs
    )
    return find_pairs(labels, settings).selectExpr(
        *COLUMN,
        "IF(other.frequency < better.frequency, other, better).spelling AS rare_value",
        "IF(other.frequency < better.frequency, better, other).spelling AS common_value",
        "other.frequency AS rare_count",
        "better.place AS better_place",
        "other.place AS other_place",
    )


def get_columns_over_typo_limit(
    columns: DataFrame, typos: DataFrame, settings: Settings
) -> DataFrame:
    """Return the profiles of columns that ``find_label_typos`` skipped due to high cardinality."""
    limit = "NULL" if settings.typo_vocabulary is None else settings.typo_vocabulary
    over_limit = typos.where("rare_value IS NULL").selectExpr(
        *COLUMN, "true AS is_beyond"
    )
    label_columns = columns.where(_IS_TEXT_OR_CATEGORY).join(over_limit, COLUMN, "left")
    return label_columns.where(f"is_beyond OR unpadded_distinct_count > {limit}")


def _find_all_label_pairs(labels: DataFrame, settings: Settings) -> DataFrame:
    spellings = vocabulary(labels, settings)
    keyed = with_columns(spellings, column=f"struct({', '.join(COLUMN)})")
    sort_keys = ("-frequency", "first_row")
    ranked = with_row_number(
        keyed, "column", sort_keys, "place", settings.rows_per_task
    )
    pairs = find_similar_pairs(spellings, settings)
    for side, alias in (("first", "better"), ("second", "other")):
        ranks = ranked.selectExpr(
            *COLUMN, "first_row", f"{_LABEL_STRUCT_SQL} AS {alias}"
        )
        pairs = with_columns(pairs, first_row=f"{side}.first_row").join(
            ranks, [*COLUMN, "first_row"]
        )
    return pairs


def _find_limited_label_pairs(labels: DataFrame, settings: Settings) -> DataFrame:
    """Find similar label pairs, using the vocabulary limit to bound task memory per column."""
    limit = settings.typo_vocabulary
    # Unpadded values stay distinct after trimming, so columns with too many can be skipped early.
    spellings = count_spellings(labels.where(f"unpadded_distinct_count <= {limit}"))
    ranked = with_columns(
        top_n_per_group(spellings, COLUMN, "frequency DESC, first_row", limit + 1),
        is_comparable=_is_comparable(col("spelling"), settings),
    )
    vocabularies = aggregate_by(
        ranked,
        COLUMN,
        size="count(*)",
        labels=collect_sorted_sql(_LABEL_STRUCT_SQL, where="is_comparable"),
    ).where(f"size > {limit} OR size(labels) > 1")
    lowercased = expr(
        f"IF(size > {limit}, array(), transform(labels, it -> lower(it.spelling)))"
    )
    index_pair = explode_outer(
        find_similar_index_pairs(lowercased, settings.similarity_pct)
    )
    pairs = with_columns(vocabularies, pair=index_pair).where(
        f"pair IS NOT NULL OR size > {limit}"
    )
    return with_columns(
        pairs, better="get(labels, pair[0])", other="get(labels, pair[1])"
    )


def vocabulary(values: DataFrame, settings: Settings) -> DataFrame:
    """Return each column's spellings, with a ``term`` ID shared by case variants."""
    spellings = materialize(
        with_columns(
            count_spellings(values),
            folded="lower(spelling)",
            is_comparable=_is_comparable(col("spelling"), settings),
            spelling_id="monotonically_increasing_id()",
        ),
        "spellings",
    )
    term_id_sql = f"min(spelling_id) OVER (PARTITION BY folded, {', '.join(COLUMN)})"
    return materialize(with_columns(spellings, term=term_id_sql), "vocabulary")


def find_candidate_term_pairs(spellings: DataFrame, similarity_pct: int) -> DataFrame:
    """Find term pairs that share a signature and pass the length and character filters."""
    num_partitions = estimate_num_partitions(spellings)
    texts = spellings.selectExpr(
        "term", "folded", f"xxhash64({', '.join(COLUMN)}) AS seed"
    )
    short_texts = texts.where(may_have_projections(col("folded"), similarity_pct))
    long_texts = (
        texts.where(may_have_ngrams(col("folded"), similarity_pct))
        .repartition(num_partitions, "term")
        .distinct()
    )
    pairs = _to_term_id_pairs(
        _find_candidates_by_projection(short_texts, similarity_pct), short_texts
    ).union(_find_candidates_by_ngram(long_texts, similarity_pct))
    return materialize(pairs.distinct(), "candidates")


def _to_term_id_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Map text pairs to term ID pairs."""
    pairs = materialize(pairs.distinct(), "close-texts")
    lookup_keys = pairs.selectExpr("explode(array(a_text, b_text)) AS folded", "seed")
    matched_terms = materialize(
        texts.join(lookup_keys, ["folded", "seed"], "semi").distinct(), "close-terms"
    )
    for side in "ab":
        term_ids = matched_terms.selectExpr(
            f"folded AS {side}_text", "seed", f"term AS {side}"
        )
        pairs = pairs.join(term_ids, [f"{side}_text", "seed"])
    return pairs.selectExpr("least(a, b) AS a_term", "greatest(a, b) AS b_term")


def _find_candidates_by_projection(texts: DataFrame, similarity_pct: int) -> DataFrame:
    """Find text pairs that may have few unmatched characters, shuffling packed batches only once.

    Partitioning is planned from a sample of the terms and does not affect the result.
    """
    num_partitions = estimate_num_partitions(texts)
    sample = texts.where(f"pmod(xxhash64(term), {_PLANNING_SHARE}) = 0")
    signatures = generate_term_signatures(
        sample.repartition(num_partitions, "term").distinct(),
        similarity_pct,
        PROJECTIONS,
        ROUTES,
    )
    group_sizes = aggregate_by(
        signatures, ["signature"], terms=f"count(*) * {_PLANNING_SHARE}"
    )
    group_sizes = with_columns(
        group_sizes, slices=f"greatest(terms DIV {_PACKED_SLICE_SIZE}, 1)"
    )
    group_sizes = materialize(group_sizes, "signature-sizes")
    total_size = group_sizes.selectExpr("coalesce(sum(terms * slices), 0)").first()[0]
    num_buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        total_size // _BUCKET_SIZE + 1,
    )
    hot_groups = (
        group_sizes.where("slices > 1").orderBy(desc("slices")).limit(_MAX_HOT_GROUPS)
    )
    slice_counts = pd.Series(
        dict(hot_groups.select("signature", "slices").collect()), dtype="int64"
    )
    # Sort by suffix so that texts in a packed batch stay similar regardless of the bucket count.
    reversed_texts = texts.selectExpr("reverse(folded) AS ending", "seed")
    reversed_texts = reversed_texts.repartitionByRange(
        num_partitions, "ending", "seed"
    ).distinct()
    terms = reversed_texts.sortWithinPartitions("ending").selectExpr(
        "reverse(ending) AS folded", "seed"
    )
    packed_batches = terms.mapInArrow(
        partial(pack_terms, similarity_pct, num_buckets, slice_counts), PACK_SCHEMA
    )
    by_bucket = packed_batches.repartitionById(num_buckets, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(
        lambda bucket: close_terms(bucket, similarity_pct), PAIR_SCHEMA
    )


def _find_candidates_by_ngram(terms: DataFrame, similarity_pct: int) -> DataFrame:
    """Find candidate pairs among long texts, which may have many unmatched characters."""
    num_partitions = estimate_num_partitions(terms)
    signatures = materialize(
        generate_term_signatures(terms, similarity_pct, GRAMS), "signatures"
    )
    group_sizes = aggregate_by(signatures, ["signature"], terms="count(*)").where(
        "terms > 1"
    )
    group_sizes = materialize(group_sizes, "shared-signatures")
    shared = with_columns(
        signatures.join(group_sizes, "signature"), slices=f"1 + terms DIV {_SLICE_SIZE}"
    )
    # Prefix filtering: similar long texts share more n-grams than either text's ``spare`` count,
    # so each can drop that many of its most frequent n-grams without losing a match.
    rank_sql = "row_number() OVER (PARTITION BY term ORDER BY terms DESC, signature)"
    rarest = (
        with_columns(shared.where("spare > 0"), rank=rank_sql)
        .where("rank > spare")
        .drop("rank")
    )
    shared = materialize(shared.where("spare = 0").union(rarest), "rare-signatures")
    left = shared.selectExpr(
        "signature",
        "pmod(xxhash64(term), slices) AS slice",
        "struct(term, sketch, length) AS a",
    )
    right = shared.selectExpr(
        "signature",
        "explode(sequence(0L, slices - 1)) AS slice",
        "struct(term, sketch, length) AS b",
    )
    min_unmatched_sql = (
        "greatest(abs(a.length - b.length), bit_count(a.sketch ^ b.sketch))"
    )
    return (
        left.repartition(num_partitions, "signature", "slice")
        .join(right, ["signature", "slice"])
        .where(
            f"a.term < b.term AND 100 * {min_unmatched_sql} <= {100 - similarity_pct} * (a.length + b.length)"
        )
        .selectExpr("a.term AS a_term", "b.term AS b_term")
    )


def find_similar_pairs(spellings: DataFrame, settings: Settings) -> DataFrame:
    """Find all pairs of similar spellings within each column of a ``vocabulary`` of any size.

    Signatures act as blocking keys: only terms that share one are compared, and similar terms
    always share one. The ``first`` struct holds the more frequent spelling, ``second`` the other.
    """
    comparable = spellings.where("is_comparable")
    pairs = find_candidate_term_pairs(comparable, settings.similarity_pct)
    term_ids = pairs.selectExpr("explode(array(a_term, b_term)) AS term")
    matched = materialize(comparable.join(term_ids, "term", "semi"), "paired-spellings")
    struct_sql = (
        "struct(-frequency AS rarity, first_row, spelling, folded, frequency, term)"
    )
    left, right = (
        matched.selectExpr(*COLUMN, f"term AS {side}_term", f"{struct_sql} AS {side}")
        for side in "ab"
    )
    candidates = (
        pairs.join(left, "a_term")
        .join(right, [*COLUMN, "b_term"])
        .selectExpr(*COLUMN, "least(a, b) AS first", "greatest(a, b) AS second")
        .repartition(estimate_num_partitions(spellings))
    )
    scaled_threshold_sql = f"(length(first.folded) + length(second.folded)) * {100 - settings.similarity_pct}L"
    distance_sql = (
        f"levenshtein(first.folded, second.folded, int({scaled_threshold_sql} DIV 100))"
    )
    candidates = (
        with_columns_no_inline(candidates, edits=distance_sql)
        .where("edits >= 0")
        .drop("edits")
    )
    similarity = thresholded_similarity(
        col("first.folded"), col("second.folded"), settings.similarity_pct
    )
    return with_columns(candidates, similarity=similarity).where(
        "similarity IS NOT NULL"
    )


def cluster_spellings(spellings: DataFrame, settings: Settings) -> DataFrame:
    """Cluster near-duplicates and case variants in a ``vocabulary`` using connected components.

    Each member gets its ``cluster_size`` and the cluster's most frequent spelling as
    ``suggested_value``.
    """
    edges = find_similar_pairs(spellings, settings).selectExpr(
        "first.term AS a", "second.term AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "term")
    members = with_columns(
        spellings.join(components, "term", "left"),
        component="coalesce(component, term)",
    )
    clusters = aggregate_by(
        members,
        ["component"],
        suggested_value="min_by(spelling, struct(-frequency, first_row))",
        cluster_size="count(*)",
    )
    return members.join(
        materialize(clusters.where("cluster_size > 1"), "clusters"), "component"
    )
