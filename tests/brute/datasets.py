"""Reference implementation of a dataset's relationships, issues, reviews and quality scores."""

from collections import defaultdict
from fractions import Fraction
from functools import cached_property
from itertools import permutations

from tests.brute import cells
from tests.brute.cells import REFERENCE_SETTINGS, firsts, percent
from tests.brute.tables import NUMERIC, TEMPORAL, is_garbled

SEVERITY_PENALTIES = {"critical": 25, "high": 10, "medium": 5, "low": 2, "info": 0}
ROLES = {"identifier", "foreign_key", "measure", "date", "category", "text", "flag"}
PROPOSAL_LISTS = ("role_corrections", "suspected_values", "missing_assessments")

# Default issue type, severity and suggested action for each rule. A rule may override them.
RULE_CLASSIFICATIONS = {
    "unreadable_file": "other critical investigate",
    "file_encoding": "encoding_error medium reencode",
    "duplicate_rows": "duplicate_rows high drop_duplicates",
    "no_primary_key": "other medium investigate",
    "date_order": "date_logic_violation high investigate",
    "missing_values": "missing_values info keep_as_null",
    "invalid_date": "invalid_date medium cast_type",
    "inconsistent_format": "inconsistent_format medium standardize_format",
    "mixed_types": "mixed_types medium cast_type",
    "type_mismatch": "type_mismatch high cast_type",
    "duplicate_keys": "duplicate_keys critical investigate",
    "orphan_foreign_key": "orphan_foreign_key high investigate",
    "negative_measure": "out_of_range high investigate",
    "discount_range": "out_of_range medium investigate",
    "outlier": "outlier low flag_only",
    "future_date": "out_of_range low investigate",
    "ancient_date": "out_of_range medium investigate",
    "constant_column": "constant_column low investigate",
    "invalid_chars": "encoding_error medium reencode",
    "whitespace": "whitespace low trim_whitespace",
    "case_inconsistency": "case_inconsistency low normalize_case",
    "typo_suspected": "typo_suspected low correct_value",
    "suspected_value": "other low investigate",
}


def issue(
    rule, table_name, column_name, rows, affected_count=0, examples=(), **overrides
):
    issue_type, severity, action = RULE_CLASSIFICATIONS[rule].split()
    return {
        "rule_name": f"issue_{rule}",
        "table_name": table_name,
        "column_name": column_name,
        "issue_type": issue_type,
        "severity": severity,
        "suggested_action": action,
        "affected_rows": affected_count,
        "affected_pct": percent(affected_count, rows),
        "examples": list(examples)[:5],
        "is_expected": False,
        "detected_by": "rule",
        "confidence": 1.0,
        "flagged": [],
    } | overrides


def find_file_issues(file):
    if file.status == "error":
        yield issue("unreadable_file", file.name, None, 0, file_id=file.file_id)
    if file.status == "warning":
        row_count = len(file.table.rows)
        garbled_rows = file.garbled_rows
        examples = firsts(cell for row in garbled_rows for cell in row)
        finding = issue(
            "file_encoding", file.name, None, row_count, len(garbled_rows), examples
        )
        yield finding | {"file_id": file.file_id}


def rank_issues(issues):
    def sort_key(finding):
        tiebreakers = (
            finding["table_name"],
            finding["column_name"] or "",
            finding["issue_type"],
        )
        return -SEVERITY_PENALTIES[finding["severity"]], tiebreakers

    ranked = [
        finding | {"issue_id": f"ISS-{rank:03}", "priority_rank": rank}
        for rank, finding in enumerate(sorted(issues, key=sort_key), 1)
    ]
    encoding_issues = [
        finding for finding in ranked if finding["issue_type"] == "encoding_error"
    ]
    for finding in ranked:
        candidates = (
            encoding_issues if finding["issue_type"] == "encoding_error" else []
        )
        finding["related_issues"] = [
            other["issue_id"]
            for other in candidates
            if other is not finding and other["table_name"] == finding["table_name"]
        ]
    return ranked


def count_invalid_proposals(review):
    def is_valid(entry):
        return (
            entry is not None
            and all(
                value is not None
                for name, value in entry.items()
                if name != "suggested_value"
            )
            and entry.get("semantic_role", "text") in ROLES
            and entry.get("issue_type", "other")
            in ("typo_suspected", "out_of_range", "other")
            and 0 <= entry.get("confidence", 0) <= 1
        )

    return sum(
        not is_valid(entry) for name in PROPOSAL_LISTS for entry in review[name] or ()
    )


class Dataset:
    def __init__(self, tables, source_issues=()):
        self.tables = list(tables)
        self.columns = [column for table in self.tables for column in table.columns]
        self.source_issues = list(source_issues)

    @classmethod
    def of_files(cls, files, missing_tables=()):
        file_issues = [finding for file in files for finding in find_file_issues(file)]
        file_issues += [
            issue("unreadable_file", name, None, 0) for name in missing_tables
        ]
        return cls((file.table for file in files if file.readable), file_issues)

    def pairs(self, source):
        is_fk_candidate = source.values and source is not source.table.key
        for target in (
            table.key for table in self.tables if table.key and is_fk_candidate
        ):
            orphans = sorted(source.keys.keys() - target.keys.keys())
            matched_count = len(source.keys) - len(orphans)
            orphan_count = sum(source.keys[orphan] for orphan in orphans)
            is_self_reference = target.table is source.table
            yield {
                "from_table": source.table.name,
                "from_column": source.name,
                "to_table": target.table.name,
                "to_column": target.name,
                "distinct_count": len(source.keys),
                "matched_count": matched_count,
                "containment": matched_count / len(source.keys),
                "name_match": not is_self_reference
                and source.name.lower() == target.name.lower(),
                "is_self_reference": is_self_reference,
                "null_count": source.gaps,
                "orphans": set(orphans),
                "orphan_samples": orphans[:5],
                "orphan_count": orphan_count,
                "match_pct": percent(
                    len(source.values) - orphan_count, len(source.values)
                ),
                "cardinality": (
                    "many_to_one" if max(source.keys.values()) > 1 else "one_to_one"
                ),
            }

    @cached_property
    def links(self):
        detection_methods = {
            (True, True): ("both", 0.95),
            (True, False): ("name_match", 0.7),
            (False, True): ("value_overlap", 0.6),
        }
        rank_fields = (
            "name_match",
            "containment",
            "is_self_reference",
            "to_table",
            "to_column",
        )
        relationships = {}
        for source in sorted(self.columns, key=lambda column: column.table.name):
            allow_value_match = source.reference_like and len(source.keys) > 1
            pairs = [
                pair
                for pair in self.pairs(source)
                if pair["name_match"]
                or (allow_value_match and pair["containment"] >= 0.8)
            ]
            if best := max(
                pairs, key=lambda pair: [pair[f] for f in rank_fields], default=None
            ):
                method, confidence = detection_methods[
                    best["name_match"], best["containment"] >= 0.8
                ]
                relationships[source] = best | {
                    "relationship_id": f"REL-{len(relationships) + 1:03}",
                    "detection_method": method,
                    "confidence": confidence,
                }
        return relationships

    def role(self, column):
        return "foreign_key" if column in self.links else column.role

    @cached_property
    def findings(self):
        issues = list(self.source_issues)
        for table in self.tables:
            issues += self._table_issues(table)
        for column in self.columns:
            issues += [*self._cell_issues(column), *self._column_issues(column)]
        return issues

    def _table_issues(self, table):
        row_count = len(table.rows)
        if table.copies:
            examples = map(list, table.copies)
            yield issue(
                "duplicate_rows", table.name, None, row_count, table.surplus, examples
            )
        if row_count and not (table.single_keys or table.composite_keys or table.key):
            yield issue("no_primary_key", table.name, None, row_count)
        for start, end in permutations(
            [c for c in table.columns if c.expected in TEMPORAL], 2
        ):
            if start.mentions(REFERENCE_SETTINGS.start_words) and end.mentions(
                REFERENCE_SETTINGS.end_words
            ):
                violations = [
                    [a, b]
                    for a, b in zip(start.cells, end.cells, strict=True)
                    if cells.moment(a)
                    and cells.moment(b)
                    and cells.moment(b) < cells.moment(a)
                ]
                if violations:
                    names = f"{start.name},{end.name}"
                    yield issue(
                        "date_order",
                        table.name,
                        names,
                        row_count,
                        len(violations),
                        violations,
                    )

    def _cell_tests(self, column):
        """Map each cell-level rule to (whether it applies, violation predicate, example getter)."""

        def parse_numbers(violations):
            return map(cells.number, violations)

        relationship = self.links.get(column)
        is_measure = self.role(column) == "measure"
        is_date = column.expected in TEMPORAL
        is_numeric_or_boolean = column.expected in (*NUMERIC, "boolean")
        return {
            "invalid_date": (is_date, lambda v: not cells.moment(v), firsts),
            "mixed_types": (
                is_numeric_or_boolean and column.detected == "mixed",
                column.misfits,
                firsts,
            ),
            "type_mismatch": (
                column.expected in NUMERIC
                and column.detected not in (*NUMERIC, "mixed"),
                column.misfits,
                firsts,
            ),
            "duplicate_keys": (
                column is column.table.key,
                lambda v: column.counts[v] > 1,
                firsts,
            ),
            "orphan_foreign_key": (
                relationship is not None,
                lambda v: cells.key(v) in relationship["orphans"],
                lambda violations: relationship["orphan_samples"],
            ),
            "negative_measure": (
                is_measure
                and column.last_word in REFERENCE_SETTINGS.non_negative_words,
                lambda v: (cells.number(v) or 0) < 0,
                parse_numbers,
            ),
            "discount_range": (
                is_measure and column.last_word == "discount",
                lambda v: not 0 <= (cells.number(v) or 0) <= 1,
                parse_numbers,
            ),
            "outlier": (
                is_measure,
                lambda v: column.is_outlying(cells.number(v)),
                lambda violations: column.profile["outlier_samples"],
            ),
            "future_date": (
                is_date and column.last_word not in REFERENCE_SETTINGS.planned_words,
                lambda v: cells.moment(v)
                and cells.moment(v) > REFERENCE_SETTINGS.as_of,
                list,
            ),
            "ancient_date": (
                is_date,
                lambda v: cells.moment(v) and cells.moment(v).year < 1900,
                list,
            ),
            "invalid_chars": (column.is_text, is_garbled, firsts),
            "whitespace": (column.is_text, lambda v: v != v.strip(), firsts),
        }

    def _cell_issues(self, column):
        issue_args = column.table.name, column.name, len(column.cells)
        indexed_cells = list(zip(column.table.row_seqs, column.cells, strict=True))
        if column.gaps:
            overrides = self._gap_grade(column)
            missing_cells = [
                (seq, cell) for seq, cell in indexed_cells if cells.missing(cell)
            ]
            flagged = [] if overrides.get("is_expected") else missing_cells
            yield issue(
                "missing_values", *issue_args, column.gaps, flagged=flagged, **overrides
            )
        for rule, (applies, predicate, get_examples) in self._cell_tests(
            column
        ).items():
            violations = [
                (seq, v)
                for seq, v in indexed_cells
                if applies and not cells.missing(v) and predicate(v)
            ]
            lacks_values = (
                rule in ("type_mismatch", "duplicate_keys") and not column.values
            )
            if violations or (applies and lacks_values):
                examples = get_examples([cell for _, cell in violations])
                finding = issue(
                    rule, *issue_args, len(violations), examples, flagged=violations
                )
                if rule == "mixed_types" and self.role(column) == "measure":
                    finding["severity"] = "high"
                yield finding | {"to_table": self.links.get(column, {}).get("to_table")}

    def _gap_grade(self, column):
        role = self.role(column)
        null_pct = column.profile["null_pct"]
        is_hierarchy = self.links.get(column, {}).get("is_self_reference")
        has_few_nulls = column.gaps == 1 or 20 * column.gaps <= len(column.cells)
        if (role == "date" and column.mentions(REFERENCE_SETTINGS.event_words)) or (
            is_hierarchy and has_few_nulls
        ):
            return {"is_expected": True}
        default_severity = ("low", "medium", "high")[(null_pct >= 5) + (null_pct >= 50)]
        severity, action = {
            "identifier": ("critical", "drop_rows"),
            "foreign_key": ("high", "investigate"),
            "measure": (default_severity, "impute_median"),
            "category": (default_severity, "impute_constant"),
            "flag": (default_severity, "impute_mode"),
        }.get(role, (default_severity, "keep_as_null"))
        return {"severity": severity, "suggested_action": action}

    def _column_issues(self, column):
        issue_args = column.table.name, column.name, len(column.cells)
        if len(formats := column.profile["detected_formats"] or ()) > 1:
            yield issue("inconsistent_format", *issue_args, 0, formats)
        if len(column.counts) == 1 < len(column.cells):
            yield issue(
                "constant_column", *issue_args, len(column.cells), column.counts
            )
        if groups := column.variants.values():
            yield issue(
                "case_inconsistency", *issue_args, 0, groups, group_count=len(groups)
            )
        if self.role(column) in ("category", "text") and len(column.spellings) <= 300:
            for *pair, _ in column.near_copies:
                rare, common = sorted(pair, key=column.spellings.get)
                finding = issue(
                    "typo_suspected",
                    *issue_args,
                    column.spellings[rare],
                    [rare, common],
                )
                yield finding | {
                    "rare_value": rare,
                    "common_value": common,
                    "confidence": 0.6,
                }

    def proposals(self, reviews, list_name):
        columns = {(column.table.name, column.name): column for column in self.columns}
        for _, review in sorted(
            {review["review_id"]: review for review in reviews}.items()
        ):
            entries = () if count_invalid_proposals(review) else review[list_name] or ()
            for entry_no, entry in enumerate(entries, 1):
                if column := columns.get((review["table_name"], entry["column_name"])):
                    yield column, entry | {
                        "review_id": review["review_id"],
                        "entry_no": entry_no,
                    }

    def corrected_roles(self, reviews):
        profiles = {
            c: c.profile | {"semantic_role": self.role(c)} for c in self.columns
        }
        for column, entry in self.proposals(reviews, "role_corrections"):
            role = profiles[column]["semantic_role"]
            if role not in ("foreign_key", entry["semantic_role"]):
                profiles[column] |= {
                    "semantic_role": entry["semantic_role"],
                    "previous_role": role,
                    "role_reason": entry["reason"],
                    "role_source": "llm",
                }
        return list(profiles.values())

    def reviewed_findings(self, reviews):
        waivers = {}
        for column, entry in self.proposals(reviews, "missing_assessments"):
            if entry["is_expected"]:
                waivers.setdefault((column.table.name, column.name), entry["reason"])
        waiver_fields = {
            "is_expected": True,
            "severity": "info",
            "suggested_action": "keep_as_null",
        }
        typos = defaultdict(set)
        for finding in self.findings:
            column_key = finding["table_name"], finding["column_name"]
            typos[column_key].add(finding.get("rare_value"))
            is_waivable = (
                finding["issue_type"] == "missing_values" and not finding["is_expected"]
            )
            reason = waivers.get(column_key) if is_waivable else None
            yield finding | {"waiver_reason": reason} | (
                {} if reason is None else waiver_fields
            )

        trimmed_cells = {
            c: [(cell or "").strip() for cell in c.cells] for c in self.columns
        }
        for column, entry in self.proposals(reviews, "suspected_values"):
            value = entry["cell_value"]
            fix = entry["suggested_value"]
            match_count = trimmed_cells[column].count(value.strip())
            if match_count and value not in typos[column.table.name, column.name]:
                issue_args = column.table.name, column.name, len(column.cells)
                yield issue(
                    "suspected_value",
                    *issue_args,
                    match_count,
                    [value, fix][: 1 + bool(fix)],
                ) | {
                    "review_id": entry["review_id"],
                    "entry_no": entry["entry_no"],
                    "issue_type": entry["issue_type"],
                    "suggested_action": "correct_value" if fix else "investigate",
                    "confidence": round(entry["confidence"], 2),
                    "detected_by": "llm",
                }

    def scores(self, findings=None):
        for table in self.tables:
            table_issues = [
                f for f in findings or self.findings if f["table_name"] == table.name
            ]
            table_issues = [
                f for f in table_issues if f["rule_name"] != "issue_unreadable_file"
            ]
            penalty = sum(
                SEVERITY_PENALTIES[f["severity"]]
                for f in table_issues
                if not f["is_expected"]
            )
            yield {
                "table_name": table.name,
                "row_count": len(table.rows),
                "column_count": len(table.columns),
                "missing_cell_count": sum(column.gaps for column in table.columns),
                "duplicate_row_count": table.surplus,
                "relationships_count": sum(
                    column in self.links for column in table.columns
                ),
                "issues_count": len(table_issues),
                "penalty": penalty,
                "quality_score": max(0, 100 - penalty),
            }

    def summary(self, findings=None):
        findings = findings or self.findings
        total_rows = sum(len(table.rows) for table in self.tables)
        weighted_sum = sum(
            score["quality_score"] * score["row_count"]
            for score in self.scores(findings)
        )
        unreadable_count = sum(
            f["rule_name"] == "issue_unreadable_file" for f in findings
        )
        return {
            "files_count": len(self.tables) + unreadable_count,
            "unreadable_count": unreadable_count,
            "tables_count": len(self.tables),
            "total_rows": total_rows,
            "relationships_count": len(self.links),
            "issues_count": len(findings),
            **{
                f"{name}_count": sum(f["severity"] == name for f in findings)
                for name in SEVERITY_PENALTIES
            },
            "global_quality_score": (
                float(round(Fraction(weighted_sum, total_rows), 1))
                if total_rows
                else 0.0
            ),
            "ready_for_cleaning": bool(self.tables) and not unreadable_count,
        }
