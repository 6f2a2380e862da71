"""In-memory reference implementation of column and table profiling."""

import math
import statistics
from collections import Counter, defaultdict
from difflib import SequenceMatcher
from functools import cached_property
from itertools import combinations, pairwise

from tests.brute import cells
from tests.brute.cells import REFERENCE_SETTINGS, firsts, four_places, percent

NUMERIC = ("integer", "float")
TEMPORAL = ("date", "datetime")


def is_garbled(cell):
    return "\N{REPLACEMENT CHARACTER}" in cell or any(
        a in "\xc2\xc3" and "\x80" <= b <= "\xbf" for a, b in pairwise(cell)
    )


def find_similar_pairs(ranked_values):
    """Yield (higher-ranked, lower-ranked, similarity) for near-duplicates in best-first input."""
    candidates = [
        value
        for value in ranked_values
        if len(value) >= 4 and not any(map(str.isdigit, value))
    ]
    char_bags = {
        value: {
            (c, n) for c, count in Counter(value.lower()).items() for n in range(count)
        }
        for value in candidates
    }
    for a, b in combinations(candidates, 2):
        if 20 * len(char_bags[a] & char_bags[b]) >= 9 * (
            len(char_bags[a]) + len(char_bags[b])
        ):
            similarity = SequenceMatcher(
                None, a.lower(), b.lower(), autojunk=False
            ).ratio()
            if 0.9 <= similarity < 1:
                yield a, b, similarity


class Column:
    def __init__(self, table, position, name):
        self.table = table
        self.position = position
        self.name = name
        self.cells = [row[position] for row in table.rows]
        self.values = [cell for cell in self.cells if not cells.missing(cell)]
        self.counts = Counter(self.values)
        self.kinds = Counter(map(cells.kind, self.values))
        self.words = cells.words(name)
        self.last_word = self.words[-1] if self.words else ""
        self.id_like = self.last_word in REFERENCE_SETTINGS.id_words
        self.reference_like = self.id_like or self.mentions(
            REFERENCE_SETTINGS.reference_words
        )
        self.gaps = len(self.cells) - len(self.values)

    def mentions(self, keywords):
        return any(word in keywords for word in self.words)

    def where(self, predicate):
        return [value for value in self.values if predicate(value)]

    @cached_property
    def families(self):
        numeric_type = "float" if self.kinds["float"] else "integer"
        return Counter(
            numeric_type if kind in NUMERIC else kind for kind in self.kinds.elements()
        )

    @cached_property
    def detected(self):
        return (
            "mixed" if len(self.families) > 1 else next(iter(self.families), "string")
        )

    @cached_property
    def expected(self):
        dominant_types = (
            name for name, n in self.families.items() if 10 * n >= 9 * len(self.values)
        )
        inferred_type = next(dominant_types, "string")
        for keywords, hinted_type, compatible_types in (
            (REFERENCE_SETTINGS.date_words, "date", TEMPORAL),
            (REFERENCE_SETTINGS.float_words, "float", NUMERIC),
            (REFERENCE_SETTINGS.integer_words, "integer", NUMERIC),
        ):
            if self.last_word in keywords and inferred_type not in compatible_types:
                return hinted_type
        return inferred_type

    @cached_property
    def role(self):
        flag_tokens = (*REFERENCE_SETTINGS.boolean_tokens, "0", "1")
        role_conditions = {
            "date": self.expected in TEMPORAL,
            "flag": len(self.counts) in (1, 2)
            and all(value.strip().lower() in flag_tokens for value in self.counts),
            "identifier": self.id_like,
            "measure": self.expected in NUMERIC,
            "category": percent(len(self.counts), len(self.values)) < 80,
            "text": True,
        }
        return next(role for role, applies in role_conditions.items() if applies)

    def misfits(self, value):
        compatible_types = next(
            (g for g in (NUMERIC, TEMPORAL, ("boolean",)) if self.expected in g), None
        )
        return (
            compatible_types is not None and cells.kind(value) not in compatible_types
        )

    @cached_property
    def numbers(self):
        parsed = [x for x in map(cells.number, self.values) if x is not None]
        return sorted(parsed) if self.expected in NUMERIC else []

    def quantile(self, probability):
        index = (len(self.numbers) - 1) * probability
        lower = self.numbers[math.floor(index)]
        upper = self.numbers[math.ceil(index)]
        return lower + (upper - lower) * (index % 1)

    @cached_property
    def fences(self):
        q1, q3 = self.quantile(0.25), self.quantile(0.75)
        return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)

    def is_outlying(self, x):
        return x is not None and max(self.fences[0] - x, x - self.fences[1]) > 1e-9

    @property
    def is_text(self):
        return self.expected in ("string", "boolean") and bool(self.values)

    @cached_property
    def spellings(self):
        return Counter(value.strip() for value in self.values)

    @cached_property
    def variants(self):
        groups = defaultdict(list)
        for spelling in sorted(self.spellings) if self.is_text else ():
            groups[spelling.lower()].append(spelling)
        return {
            lower: group for lower, group in sorted(groups.items()) if len(group) > 1
        }

    @cached_property
    def near_copies(self):
        return list(
            find_similar_pairs(value for value, _ in self.spellings.most_common())
        )

    @cached_property
    def keys(self):
        return Counter(map(cells.key, self.values))

    @cached_property
    def profile(self):
        most_common = self.counts.most_common(5)
        nonconforming = self.where(self.misfits)
        return defaultdict(
            type(None),
            table_name=self.table.name,
            column_name=self.name,
            column_position=self.position,
            row_count=len(self.cells),
            null_count=self.gaps,
            null_pct=percent(self.gaps, len(self.cells)),
            value_count=len(self.values),
            distinct_count=len(self.counts),
            unique_pct=percent(len(self.counts), len(self.values)),
            is_unique=0 < len(self.counts) == len(self.values),
            detected_type=self.detected,
            expected_type=self.expected,
            semantic_role=self.role,
            sample_values=firsts(self.values),
            top_values=[value for value, _ in most_common],
            top_counts=[count for _, count in most_common],
            nonconforming_count=len(nonconforming),
            nonconforming_samples=firsts(nonconforming),
            **(self._number_profile() if self.numbers else {}),
            **(self._date_profile() if self.expected in TEMPORAL else {}),
            **(self._text_profile() if self.is_text else {}),
        )

    def _number_profile(self):
        outliers = [x for x in reversed(self.numbers) if self.is_outlying(x)]
        stats = {
            "min_value": self.numbers[0],
            "max_value": self.numbers[-1],
            "mean_value": statistics.mean(self.numbers),
            "std_value": statistics.stdev(self.numbers) if self.numbers[1:] else None,
            "q1": self.quantile(0.25),
            "median": self.quantile(0.5),
            "q3": self.quantile(0.75),
            "low_fence": self.fences[0],
            "high_fence": self.fences[1],
        }
        return {name: four_places(value) for name, value in stats.items()} | {
            "number_count": len(self.numbers),
            "zero_count": self.numbers.count(0),
            "negative_count": sum(x < 0 for x in self.numbers),
            "outlier_count": len(outliers),
            "outlier_samples": list(map(four_places, firsts(outliers))),
        }

    def _date_profile(self):
        timestamps = list(filter(None, map(cells.moment, self.values)))
        invalid = self.where(lambda value: not cells.moment(value))
        return {
            "min_date": min(timestamps, default=None),
            "max_date": max(timestamps, default=None),
            "invalid_date_count": len(invalid),
            "invalid_date_samples": firsts(invalid),
            "future_date_count": sum(
                ts > REFERENCE_SETTINGS.as_of for ts in timestamps
            ),
            "detected_formats": sorted(set(map(cells.layout, self.values)) - {None}),
        }

    def _text_profile(self):
        untrimmed = self.where(lambda v: v != v.strip())
        garbled = self.where(is_garbled)
        return {
            "min_length": min(map(len, self.values)),
            "max_length": max(map(len, self.values)),
            "whitespace_count": len(untrimmed),
            "whitespace_samples": firsts(untrimmed),
            "invalid_char_count": len(garbled),
            "invalid_char_samples": firsts(garbled),
            "case_variants_count": len(self.variants),
        }


class Table:
    def __init__(self, name, column_names, rows, row_seqs=None):
        self.name, self.rows = name, rows
        self.row_seqs = row_seqs or range(1, len(rows) + 1)
        self.columns = [
            Column(self, i, column_name) for i, column_name in enumerate(column_names)
        ]

    def __getitem__(self, name):
        return next(column for column in self.columns if column.name == name)

    def identifies(self, *columns):
        has_no_nulls = not any(column.gaps for column in columns)
        key_tuples = zip(*(column.cells for column in columns), strict=True)
        return has_no_nulls and len(set(key_tuples)) == len(self.rows)

    @cached_property
    def copies(self):
        groups = defaultdict(list)
        for row_seq, row in zip(self.row_seqs, self.rows, strict=True):
            groups[tuple(cell or "" for cell in row)].append(row_seq)
        return {row: row_seqs for row, row_seqs in groups.items() if row_seqs[1:]}

    @property
    def surplus(self):
        return sum(len(row_seqs) - 1 for row_seqs in self.copies.values())

    @cached_property
    def single_keys(self):
        candidates = filter(self.identifies, self.columns) if self.rows else ()
        return sorted(candidates, key=lambda column: (-column.id_like, column.name))

    @cached_property
    def composite_keys(self):
        candidates = sorted(self.columns, key=lambda column: -column.id_like)[:10]
        pairs = () if self.single_keys else combinations(candidates, 2)
        return [pair for pair in pairs if self.identifies(*pair)][:3]

    @cached_property
    def key(self):
        if self.columns[0].id_like:
            composite_key_columns = {
                column for pair in self.composite_keys for column in pair
            }
            return None if self.columns[0] in composite_key_columns else self.columns[0]
        return next((column for column in self.single_keys if column.id_like), None)
