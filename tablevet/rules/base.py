"""Rule definition and evaluation of rules against profiling metrics."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame

from tablevet.functions.formats import percent_sql, quoted, format_message


class Subject(Enum):
    """The grain of the metrics that a rule is evaluated against."""

    FILE = "file"
    TABLE = "table"
    PERIOD = "pair of start and end date columns"
    COLUMN = "column"
    TYPO = "pair of similar labels"
    PROPOSAL = "value doubted in a review"


@dataclass(frozen=True, kw_only=True)
class Rule:
    """A predicate on profiling metrics and the issue to report when it matches.

    ``description``, ``criterion`` and ``advice`` are message templates with ``{SQL}`` placeholders.
    The fields from ``when`` through ``tie_break`` are SQL expressions over the metrics.
    """

    name: str
    subject: Subject = Subject.COLUMN
    issue_type: str
    description: str
    criterion: str
    advice: str

    when: str
    severity: str
    action: str
    affected_rows: str = "0"
    is_expected: str = "false"
    confidence: str = "1"
    detected_by: str = "'rule'"
    examples: str = "array()"
    tie_break: str = "array(0, 0, 0)"

    # Whether each example is itself an array.
    nested_examples: bool = False
    # Optional metrics required to evaluate the rule, and those required only for its examples.
    needs: tuple[str, ...] = ()
    examples_need: tuple[str, ...] = ()
    # Predicate on column name hints. Columns that do not match can be pruned from the read.
    names: str = "true"
    # For cell-level rules, the predicate that selects the affected cells.
    cell: str | None = None

    def issue(self, examples: str) -> str:
        """Build the SQL for the issue struct, using the given ``examples`` expression."""
        return f"""named_struct(
            'rule_name', {quoted(self.name)},
            'issue_type', {format_message(self.issue_type)},
            'severity', {self.severity},
            'suggested_action', {self.action},
            'affected_rows', bigint({self.affected_rows}),
            'affected_pct', {percent_sql(self.affected_rows, "row_count")},
            'is_expected', {self.is_expected},
            'confidence', double({self.confidence}),
            'detected_by', {self.detected_by},
            'examples', {examples},
            'description', {format_message(self.description)},
            'rule', {format_message(self.criterion)},
            'suggested_action_details', {format_message(self.advice)},
            'tie_break', CAST({self.tie_break} AS array<bigint>))"""

    @property
    def fires(self) -> str:
        """SQL predicate that is true when the rule reports an issue."""
        return f"(({self.names}) AND ({self.when}))"

    @property
    def examples_as_text(self) -> str:
        """SQL for the examples as a string array, with nested examples serialized to JSON."""
        if self.nested_examples:
            return f"coalesce(transform({self.examples}, example -> to_json(example)), array())"
        return f"coalesce(CAST({self.examples} AS array<string>), array())"


def apply_rules(
    metrics: DataFrame, rules: Iterable[Rule], with_examples: bool = True
) -> DataFrame:
    """Evaluate all rules in a single projection over ``metrics`` and return one row per issue."""

    def build_issue_sql(rule: Rule) -> str:
        examples = (
            rule.examples_as_text if with_examples else "CAST(NULL AS array<string>)"
        )
        return f"IF({rule.fires}, {rule.issue(examples)}, NULL)"

    issues_sql = (
        f"inline(array_compact(array({', '.join(map(build_issue_sql, rules))})))"
    )
    return metrics.selectExpr(
        "dataset", "table_id", "table_name", "column_name", issues_sql
    )


def apply_rule(metrics: DataFrame, rule: Rule) -> DataFrame:
    """Return the rows that trigger ``rule``, adding an ``issue`` struct with typed examples."""
    issue_sql = rule.issue(f"coalesce({rule.examples}, array())")
    return metrics.where(rule.fires).selectExpr("*", f"{issue_sql} AS issue")
