"""Arrow-batched fuzzy string matching helpers with no built-in Spark equivalent.

Similarity is the Ratcliff-Obershelp ratio: twice the number of matched characters divided by the
combined length. At a 90% threshold, at most 10% of a similar pair's characters are unmatched. Every
filter here is derived from that bound, so none produces false negatives.
"""

import sys
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Signature kinds: projections for pairs with few unmatched characters, n-grams for those with many.
PROJECTIONS, GRAMS = "projections", "grams"
# Routing keys shared by two sibling projections, so one replica of a text can serve both.
ROUTES = "routes"

# Maximum unmatched characters covered by projections with one and with two alphabet partitions.
_MAX_UNMATCHED_BY_LEVEL = {1: 8, 2: 13}
# Multipliers for hashing code points and mixing hashes.
_HASH_MULTIPLIER_32 = 0x9E3779B1
_HASH_MULTIPLIER_64 = 0x9E3779B97F4A7C15
_TEXT_BATCH_SIZE = 8192


def _longest_common_substring(left: str, right: str) -> tuple[int, int]:
    """Return the start in ``left`` and the length of the leftmost longest common substring."""
    start = size = pos = 0
    while pos + size < len(left):
        if left[pos + size // 2 : pos + size + 1] not in right:
            pos += size // 2 + 1
        elif (match_pos := right.find(left[pos : pos + size + 1])) < 0:
            pos += 1
        else:
            start = pos
            size = len(commonprefix([left[pos:], right[match_pos:]]))
    return start, size


def ratio(first: str, second: str) -> float:
    """Compute similarity by matching the longest common substring, then repeating on each side."""
    matched, stack = 0, [(first, second)]
    while stack:
        left, right = stack.pop()
        start, size = _longest_common_substring(left, right)
        if size:
            before, _, after = right.partition(left[start : start + size])
            stack += [(left[:start], before), (left[start + size :], after)]
            matched += size
    return 2 * matched / (len(first) + len(second))


def _common_subsequence_length(first: str, second: str) -> int:
    """Compute bit-parallel LCS length, an upper bound on matched characters (Hyyrö, 2004)."""
    char_masks = Counter()
    for pos, char in enumerate(first):
        char_masks[char] |= 1 << pos
    unmatched = full_mask = (1 << len(first)) - 1
    for char in second:
        matches = unmatched & char_masks[char]
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(first) - unmatched.bit_count()


def _thresholded_ratio(first: str, second: str, pct: int) -> float | None:
    if 200 * _common_subsequence_length(first, second) < pct * (
        len(first) + len(second)
    ):
        return None
    similarity = ratio(first, second)
    return similarity if similarity >= pct / 100 else None


def thresholded_similarity(first: Column, second: Column, pct: int) -> Column:
    """Return the similarity ratio, or null if below ``pct`` percent. Argument order matters."""

    @pandas_udf("double")
    def score_pairs(left: pd.Series, right: pd.Series) -> pd.Series:
        ratios = [
            _thresholded_ratio(a, b, pct) for a, b in zip(left, right, strict=True)
        ]
        return pd.Series(ratios, dtype="float64")

    # Mark the UDF nondeterministic so filtering on its result doesn't make Spark evaluate it twice.
    return score_pairs.asNondeterministic()(first, second)


def find_similar_index_pairs(labels: Column, pct: int) -> Column:
    """Return index pairs ``[i, j]``, i < j, of similar but non-identical texts in a short array."""

    def find_pairs(texts: Sequence[str]) -> list[list[int]]:
        bit_positions: dict[tuple[str, int], int] = {}
        bitsets = [
            sum(
                1 << bit_positions.setdefault((char, occurrence), len(bit_positions))
                for char, count in Counter(text).items()
                for occurrence in range(count)
            )
            for text in texts
        ]
        return [
            [i, j]
            for j, second in enumerate(texts)
            for i, first in enumerate(texts[:j])
            if 200 * (bitsets[i] & bitsets[j]).bit_count()
            >= pct * (len(first) + len(second))
            and first != second
            and _thresholded_ratio(first, second, pct)
        ]

    @pandas_udf("array<array<int>>")
    def find_pairs_udf(label_lists: pd.Series) -> pd.Series:
        return pd.Series(
            [find_pairs(list(texts)) for texts in label_lists], dtype=object
        )

    return find_pairs_udf(labels)


def _unmatched_budgets(length: int, pct: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the possible lengths of a similar text and the max unmatched characters for each."""
    lengths = np.arange(1, length * (200 - pct) // pct + 1)
    diffs = np.abs(lengths - length)
    allowed = (lengths + length) * (100 - pct) // 100
    return (
        lengths[diffs <= allowed],
        (allowed - (allowed - diffs) % 2)[diffs <= allowed],
    )


def get_projection_ids(length: int, pct: int) -> np.ndarray:
    """Return IDs of projections such that similar texts are equal under at least one of them.

    Each character maps to a bit vector, and a mask drops the characters orthogonal to it. Any d
    vectors of d + 1 bits share a non-zero orthogonal mask, so some mask drops all of a pair's
    unmatched characters and makes the two texts equal (Pagh, "Locality-sensitive hashing without
    false negatives", 2016). If the alphabet is split in two, one partition contains at most half
    of those characters.

    An ID is four times the mask, plus 1 for the full alphabet, or 2 or 3 for one of its partitions.
    """
    budgets = _unmatched_budgets(length, pct)[1]
    ids = []
    prev_limit = -1
    for num_parts, limit in _MAX_UNMATCHED_BY_LEVEL.items():
        if len(level_budgets := budgets[(prev_limit < budgets) & (budgets <= limit)]):
            masks = range(1, 2 << int(level_budgets.max()) // num_parts)
            ids += [
                4 * mask + num_parts + part
                for part in range(num_parts)
                for mask in masks
            ]
        prev_limit = limit
    return np.array(ids, np.uint16)


def get_route_ids(length: int, pct: int) -> np.ndarray:
    """Return one projection ID from each sibling pair for a text of the given length."""
    ids = get_projection_ids(length, pct)
    return ids[ids >= get_sibling_projections(ids)]


def get_sibling_projections(ids: np.ndarray) -> np.ndarray:
    """Return the projection IDs with the lowest mask bit flipped. Mask 1 is its own sibling."""
    return np.where(ids < 8, ids, ids ^ 4)


def hash_projections(
    codes: np.ndarray, ids: np.ndarray, with_twins: bool = False
) -> np.ndarray:
    """Hash the characters each projection retains. The result's last axis indexes the texts.

    With ``with_twins``, return routing keys: only characters that the sibling projection also
    retains are hashed, so texts that are equal under either projection share a route.
    """
    columns = np.ascontiguousarray(codes.T)
    vectors = (columns * np.uint64(_HASH_MULTIPLIER_32) >> np.uint64(13)).astype(
        np.uint16
    )
    other_parts = 3 - (columns.astype(np.uint16) & 1)
    masks = ids >> 2
    sibling_masks = get_sibling_projections(ids) >> 2
    parts = ids & 3
    hashes = ids + np.full(len(codes), with_twins << 16, np.uint64)
    for code, vector, other_part in zip(columns, vectors, other_parts, strict=True):
        is_retained = np.bitwise_count(vector & masks) & (parts != other_part)
        if with_twins:
            is_retained &= np.bitwise_count(vector & sibling_masks)
        hashes += (hashes * np.uint64(_HASH_MULTIPLIER_64 - 1) + code) * is_retained
    return hashes


def may_have_projections(text: Column, pct: int) -> Column:
    """Return false if the text is long enough that n-grams cover even its shortest matches."""
    unmatched_limit = max(_MAX_UNMATCHED_BY_LEVEL.values()) + 2
    return (
        F.length(text).cast("bigint") * (2 * (100 - pct))
        < (200 - pct) * unmatched_limit
    )


def may_have_ngrams(text: Column, pct: int) -> Column:
    """Return false if the text is short enough that projections cover all of its matches."""
    return F.length(text).cast("bigint") * (2 * (100 - pct)) > pct * max(
        _MAX_UNMATCHED_BY_LEVEL.values()
    )


def _hash_ngrams(codes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each text's character n-grams, giving repeated occurrences distinct hashes."""
    num_ngrams = codes.shape[1] - ngram_size + 1
    hashes = np.zeros((len(codes), num_ngrams), np.uint64)
    for offset in range(ngram_size):
        hashes = (hashes + codes[:, offset : offset + num_ngrams]) * np.uint64(
            _HASH_MULTIPLIER_64
        )
    hashes.sort(axis=1)
    return hashes + _count_prior_duplicates(hashes)


def _count_prior_duplicates(rows: np.ndarray) -> np.ndarray:
    """Count the equal values that precede each element in its row. Each row must be sorted."""
    idx = np.arange(rows.shape[1], dtype=np.uint64)
    return idx - np.maximum.accumulate(idx * (rows != np.roll(rows, 1, axis=1)), axis=1)


def signature_matrix(
    codes: np.ndarray, pct: int, kinds: Collection[str] = (PROJECTIONS, GRAMS)
) -> tuple[np.ndarray, np.ndarray]:
    """Compute signatures for equal-length code point rows. Similar texts share at least one.

    Projections are selective only when few characters are unmatched. Beyond that, n-grams are used:
    d unmatched characters split the matched ones into at most d + 1 blocks, each of which loses
    n - 1 n-grams. Similar texts therefore share several n-grams. The second return value gives,
    for each column, how many signatures of that kind a text can safely drop.
    """
    length = codes.shape[1]
    max_unmatched = max(_MAX_UNMATCHED_BY_LEVEL.values())
    (other_lengths, budgets), blocks = _unmatched_budgets(length, pct), []
    if PROJECTIONS in kinds and len(ids := get_projection_ids(length, pct)):
        blocks.append(hash_projections(codes, ids[:, None]).T)
    if ROUTES in kinds and len(ids := get_route_ids(length, pct)):
        blocks.append(hash_projections(codes, ids[:, None], with_twins=True).T)
    slack = np.zeros(sum(block.shape[1] for block in blocks), np.int64)
    if GRAMS in kinds and (needs_ngrams := budgets > max_unmatched).any():
        min_budget = max_unmatched + 1
        ngram_size = -(-pct * min_budget // (2 * (100 - pct) * (min_budget + 1)))
        min_overlap = (length + other_lengths - budgets) // 2 - (ngram_size - 1) * (
            budgets + 1
        )
        blocks.append(_hash_ngrams(codes, ngram_size))
        slack = np.append(
            slack, np.full(blocks[-1].shape[1], min_overlap[needs_ngrams].min() - 1)
        )
    return np.hstack([codes[:, :0], *blocks]), slack


def build_char_bitmaps(codes: np.ndarray) -> np.ndarray:
    """Build bitmaps by flipping one bit per character. Their Hamming distance is a lower bound on
    the number of differing characters (Sandes, Teodoro and Melo, "Bitmap filter", 2017).
    """
    sorted_codes = np.sort(codes, axis=1)
    bits = (
        sorted_codes + np.uint64(27) * _count_prior_duplicates(sorted_codes)
    ) % np.uint64(64)
    return np.bitwise_xor.reduce(np.uint64(1) << bits, axis=1)


def code_points(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and code point matrix for each batch of equal-length texts."""
    lengths = pc.utf8_length(texts).to_numpy()
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for start in range(0, len(group), _TEXT_BATCH_SIZE):
            indices = group[start : start + _TEXT_BATCH_SIZE]
            encoded = concat_utf8(texts, indices).decode().encode("utf-32-le")
            yield indices, np.frombuffer(encoded, "<u4").reshape(
                len(indices), -1
            ).astype(np.uint64)


def concat_utf8(texts: pa.Array, indices: np.ndarray) -> bytes:
    """Concatenate the UTF-8 bytes of the texts at ``indices`` without a separator."""
    selected = texts.take(indices).cast(pa.large_binary())
    return selected.buffers()[2][: selected.total_values_length].to_pybytes()


def generate_term_signatures(terms_df: DataFrame, pct: int, *kinds: str) -> DataFrame:
    """Explode (``term``, ``folded``, ``seed``) rows to one row per signature of the given kinds."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, codes in code_points(batch["folded"]):
                hashes, slack = signature_matrix(codes, pct, kinds)
                hashes = hashes.view(np.int64)
                num_signatures = len(slack)
                yield pa.record_batch(
                    {
                        "signature": (
                            hashes ^ batch["seed"].to_numpy()[indices, None]
                        ).ravel(),
                        "term": batch["term"]
                        .to_numpy()[indices]
                        .repeat(num_signatures),
                        "sketch": build_char_bitmaps(codes)
                        .view(np.int64)
                        .repeat(num_signatures),
                        "length": np.full(hashes.size, codes.shape[1], np.int64),
                        "spare": np.tile(slack, len(indices)),
                    }
                )

    schema = "signature bigint, term bigint, sketch bigint, length bigint, spare bigint"
    return terms_df.mapInArrow(compute_signatures, schema)
