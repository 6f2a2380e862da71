"""Detects and redacts PII: structured types by regex, names and secrets by a skip-chain CRF.

The CRF (following Sutton and McCallum) has a node for every token that is capitalised or mixes
letters and digits; all other tokens are treated as neither a name nor a secret. Chain edges connect
adjacent nodes. Skip edges connect every repeated or similar token to its first mention, at any
distance, so a single strong cue such as "Dear Anna" labels all mentions in the text.

Each document is tagged whole and independently, in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, xxhash64

from tablevet.llm.arrays import Bytes, Words, distinct, numbers, lengths_to_run_ids
from tablevet.llm.frames import TEXT_EXPR, text_udf
from tablevet.llm.pii_examples import Example, generate_seed_examples
from tablevet.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from tablevet.llm.skip_chain import ABSENT_FEATURE, Graph, SkipChainCrf, fit_crf
from tablevet.support.frames import spread

_LABELS = (None, "name", "secret")
PII_KINDS = (*PATTERN_KINDS, *_LABELS[1:])

_CHAIN, _REPEATED, _SIMILAR = _EDGE_KINDS = range(3)
_PLAIN, _CAPITALISED, _UPPER, _INITIAL, _SHORT_CODE, _LONG_CODE = range(6)
# Separators allowed between two words of the same name.
_JOINERS = (b" ", b"-", b"'")
# Minimum document frequency for a word or separator to be a feature, so names are not memorised.
_MIN_TEXTS = 5
_VOCABULARY_BITS = 18
_TEXT_EDGE, _UNKNOWN = range(2)
_OWN_WORD_TEMPLATE = 2
# A context is a cue only if seen with enough out-of-vocabulary words, nearly all names or secrets.
_MIN_CUE_USES, _MIN_CUE_PRECISION = 8, 0.95
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


class PiiTagger(NamedTuple):
    """A trained CRF and its vocabulary of lowercase words and separators."""

    vocabulary: pa.Array
    field: SkipChainCrf

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> PiiTagger:
        """Train on texts with all names and secrets annotated; other span kinds are ignored."""
        tokens = _Tokens.of(
            pa.array([example.text for example in examples], pa.string())
        )
        vocabulary = tokens.common_strings()
        graph, doc_idx, starts, *_ = tokens.graph(vocabulary, np.empty(0, np.int64))
        labels = np.zeros(len(doc_idx), np.int64)
        starts = tokens.code_points(doc_idx, starts)
        for i, example in enumerate(examples):
            nodes = np.arange(*np.searchsorted(doc_idx, [i, i + 1]))
            for kind, start, end in example.spans:
                if kind in _LABELS:
                    in_span = (start <= starts[nodes]) & (starts[nodes] < end)
                    labels[nodes[in_span]] = _LABELS.index(kind)
        # Prune weak context features, which would accumulate over many mentions in a long text.
        for contexts in graph.features[_OWN_WORD_TEMPLATE + 1 :]:
            context_ids = np.unique(contexts, return_inverse=True)[1]
            support = np.bincount(
                context_ids, graph.features[_OWN_WORD_TEMPLATE] == ABSENT_FEATURE
            )
            is_precise = (
                np.bincount(context_ids, labels > 0) >= _MIN_CUE_PRECISION * support
            )
            contexts[~(is_precise & (support >= _MIN_CUE_USES))[context_ids]] = (
                ABSENT_FEATURE
            )
        cues = np.setdiff1d(graph.features, ABSENT_FEATURE)
        graph = tokens.graph(vocabulary, cues).graph._replace(features=graph.features)
        return cls(vocabulary, fit_crf(graph, labels, len(_LABELS), len(_EDGE_KINDS)))

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's regex spans, plus the CRF spans that do not overlap them."""
        tokens = _Tokens.of(texts)
        doc_spans = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(
            tokens.cells.count(tokens.cells.among("@0123456789"))
        ):
            doc_spans[row] = find_pattern_spans(texts[row].as_py())

        graph, doc_idx, starts, ends, adjacent = tokens.graph(
            self.vocabulary, self.field.keys
        )
        labels = self.field.marginals(graph).argmax(axis=0)
        continues_span = np.zeros(len(labels) + 1, bool)
        continues_span[adjacent] = labels[adjacent] == labels[adjacent - 1]
        first, last = (
            np.flatnonzero((labels > 0) & ~mask)
            for mask in (continues_span[:-1], continues_span[1:])
        )
        doc_idx, labels = doc_idx[first], labels[first]
        starts, ends = tokens.code_points(doc_idx, starts[first]), tokens.code_points(
            doc_idx, ends[last]
        )
        for row in np.unique(doc_idx):
            covered = np.zeros(np.diff(tokens.cells.offsets[row : row + 2]), bool)
            for span in doc_spans[row]:
                covered[span.start : span.end] = True
            doc_spans[row] += sorted(
                Span(_LABELS[labels[i]], int(starts[i]), int(ends[i]))
                for i in range(*np.searchsorted(doc_idx, [row, row + 1]))
                if not covered[starts[i] : ends[i]].any()
            )
        return doc_spans


@cache
def default_tagger() -> PiiTagger:
    """Return a cached tagger trained on the seed examples. Training takes about a second."""
    return PiiTagger.fit(generate_seed_examples())


def train_tagger(annotated_df: DataFrame, max_examples: int = 2000) -> PiiTagger:
    """Train on the seed examples and at most ``max_examples`` rows of ``text`` and ``spans``."""
    examples_df = annotated_df.selectExpr(
        f"{TEXT_EXPR} AS text", "array_compact(spans) AS spans"
    )
    sample_rows = (
        examples_df.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    )
    user_examples = [
        Example(text, [Span(span.kind, span.start, span.end) for span in spans or ()])
        for text, spans in sample_rows
    ]
    return PiiTagger.fit(generate_seed_examples() + user_examples)


def detect_pii(docs_df: DataFrame, tagger: PiiTagger | None = None) -> DataFrame:
    """Add ``spans`` of (kind, start, end) in code points, in ``PII_KINDS`` order and then by start.

    Regex spans of different kinds may overlap. Null or empty texts have no spans, duplicate rows
    get identical spans, and a token whose labels are equally likely is left untagged.
    """
    tagger = tagger or default_tagger()
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )
    detect_udf = text_udf(
        lambda: lambda texts: pa.array(tagger.spans(texts), spans_type), _SPANS_SCHEMA
    )
    return spread(docs_df).withColumn("spans", detect_udf(col("text")))


def redact_pii(docs_df: DataFrame, tagger: PiiTagger | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, merging overlaps.

    Texts without spans (including nulls) and all other columns are left unchanged.
    """
    tagger = tagger or default_tagger()

    def redact_batch(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, tagger.spans(texts))
        redacted = [
            _redact_spans(text.as_py(), spans) if spans else None
            for text, spans in pairs
        ]
        return pa.array(redacted, pa.string())

    redacted_col = text_udf(lambda: redact_batch, "string")(col("text"))
    return spread(docs_df).withColumn("text", coalesce(redacted_col, "text"))


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


class _TokenGraph(NamedTuple):
    """A CRF graph, each node's document and byte range, and the nodes directly after another."""

    graph: Graph
    doc: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    adjoining: np.ndarray


class _Tokens(NamedTuple):
    """The alphanumeric tokens of a batch, dictionary-encoded: ``place`` indexes ``spellings``."""

    cells: Bytes
    words: Words
    spellings: pa.Array
    place: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        text_bytes = Bytes.of(texts)
        words = text_bytes.runs(text_bytes.letters())
        spellings, spelling_ids = distinct(text_bytes.cut(words.starts, words.ends))
        return cls(text_bytes, words, spellings.cast(pa.string()), spelling_ids)

    def code_points(self, doc_idx: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets within each document."""
        offsets = np.array([self.cells.offsets[doc_idx], byte_offsets])
        offsets -= np.searchsorted(np.flatnonzero(self.cells.data >> 6 == 2), offsets)
        return offsets[1] - offsets[0]

    def common_strings(self) -> pa.Array:
        """Return the frequent lowercase words and separators, by descending document frequency."""
        starts, ends, offsets = self.words
        lowercase = pc.utf8_lower(self.spellings).cast(pa.binary()).take(self.place)
        separators = self.cells.cut(ends[:-1], starts[1:])
        terms, term_ids = distinct(pa.concat_arrays([lowercase, separators]))
        doc_idx = lengths_to_run_ids(np.diff(offsets))
        doc_freq = np.bincount(
            np.unique(np.append(doc_idx, doc_idx[1:]) << 32 | term_ids) & 0xFFFFFFFF
        )
        frequent = np.argsort(-doc_freq, kind="stable")[
            : np.count_nonzero(doc_freq >= _MIN_TEXTS)
        ]
        return terms.take(frequent[: (1 << _VOCABULARY_BITS) - 2])

    def shapes(self) -> np.ndarray:
        """Return the word shape of each distinct token."""
        token_bytes = Bytes.of(self.spellings)
        lengths = np.diff(token_bytes.offsets)
        n_digits = token_bytes.count(token_bytes.among("0123456789"))
        is_code = (n_digits > 0) & (n_digits < lengths) & (lengths >= 6)
        is_capitalised = numbers(
            pc.utf8_is_upper(pc.utf8_slice_codeunits(self.spellings, 0, 1))
        )
        is_upper = numbers(pc.utf8_is_upper(self.spellings))
        conditions = [
            is_code & (lengths >= 16),
            is_code,
            ~is_capitalised | (n_digits > 0),
            lengths == 1,
            is_upper,
        ]
        return np.select(
            conditions,
            [_LONG_CODE, _SHORT_CODE, _PLAIN, _INITIAL, _UPPER],
            _CAPITALISED,
        )

    def graph(self, vocabulary: pa.Array, cues: np.ndarray) -> _TokenGraph:
        """Build the CRF graph: a node per candidate token, with its features and edges."""
        (starts, ends, offsets), shapes = self.words, self.shapes()
        token_idx = np.flatnonzero(shapes[self.place] != _PLAIN)
        doc_idx = np.searchsorted(offsets, token_idx, "right") - 1
        spelling_ids = self.place[token_idx]
        node_shapes = shapes[spelling_ids]
        lowercase = pc.utf8_lower(self.spellings).cast(pa.binary())

        def encode(terms: pa.Array) -> np.ndarray:
            return numbers(pc.index_in(terms, vocabulary).fill_null(-1)) + _UNKNOWN + 1

        def get_neighbour(
            values: np.ndarray, step: int, default: np.ndarray | int
        ) -> np.ndarray:
            in_bounds = (offsets[doc_idx] <= token_idx + step) & (
                token_idx + step < offsets[doc_idx + 1]
            )
            return np.where(
                in_bounds, values.take(token_idx + step, mode="clip"), default
            )

        separators = self.cells.cut(
            get_neighbour(ends, -1, self.cells.offsets[doc_idx]), starts[token_idx]
        )
        left_sep = encode(separators)
        right_sep = encode(
            self.cells.cut(
                ends[token_idx],
                get_neighbour(starts, 1, self.cells.offsets[doc_idx + 1]),
            )
        )
        word_ids = encode(lowercase)[self.place]
        window = {
            step: get_neighbour(word_ids, step, _TEXT_EDGE) for step in range(-2, 3)
        }

        # Tokens are similar if they match ignoring case and any trailing "s".
        stem_ids = distinct(
            pc.utf8_rtrim(lowercase.take(spelling_ids).cast(pa.string()), "s")
        )[1]
        _, first_idx, group_ids = np.unique(
            doc_idx << 32 | stem_ids, return_index=True, return_inverse=True
        )
        nodes = np.arange(len(token_idx))
        first_mention = first_idx[group_ids]
        repeats = np.flatnonzero(first_mention != nodes)
        follows_joiner = numbers(pc.is_in(separators, pa.array(_JOINERS))) & (
            token_idx > offsets[doc_idx]
        )
        is_code = node_shapes >= _SHORT_CODE

        # A word that also appears in lowercase in the same text is rarely a name.
        doc_word_keys = (
            lengths_to_run_ids(np.diff(offsets)) << 32
            | distinct(lowercase)[1][self.place]
        )
        is_common = numbers(
            pc.is_in(
                doc_word_keys[token_idx], pa.array(np.delete(doc_word_keys, token_idx))
            )
        )
        adjacent = (
            np.flatnonzero(
                follows_joiner[1:] & (np.diff(token_idx) == 1) & ~np.diff(is_code)
            )
            + 1
        )

        # Orthographic features fire only on the first mention. Word and context features follow.
        templates = [
            (first_mention == nodes, [is_common]),
            (first_mention == nodes, [node_shapes, is_common, follows_joiner]),
            (window[0] > _UNKNOWN, [window[0]]),
            (window[-1] > _UNKNOWN, [window[-1], left_sep]),
            (
                np.minimum(window[-2], window[-1]) > _UNKNOWN,
                [window[-2], window[-1], left_sep],
            ),
            (
                np.minimum(window[1], window[2]) > _UNKNOWN,
                [right_sep, window[1], window[2]],
            ),
        ]
        features = np.empty((len(templates), len(token_idx)), np.int64)
        for template_idx, (is_active, parts) in enumerate(templates):
            key = sum(
                part.astype(np.int64) << _VOCABULARY_BITS * i
                for i, part in enumerate(parts)
            )
            key = (2 * key + is_code) * len(templates) + template_idx
            features[template_idx] = np.where(is_active, key, ABSENT_FEATURE)

        # A sentence's first word is always capitalised, so chain it to the next only given a cue.
        contexts = features[_OWN_WORD_TEMPLATE + 1 :, adjacent - 1]
        has_cue = np.isin(contexts, cues[cues != ABSENT_FEATURE]).any(axis=0)
        chained = adjacent[follows_joiner[adjacent - 1] | has_cue]
        edge_kinds = [
            np.full(len(chained), _CHAIN),
            np.where(
                spelling_ids[repeats] == spelling_ids[first_mention[repeats]],
                _REPEATED,
                _SIMILAR,
            ),
        ]
        edges = (
            np.append(chained - 1, first_mention[repeats]),
            np.append(chained, repeats),
            np.append(*edge_kinds),
        )
        return _TokenGraph(
            Graph(features, *edges),
            doc_idx,
            starts[token_idx],
            ends[token_idx],
            adjacent,
        )
