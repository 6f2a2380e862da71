"""Data quality rules for files, tables, primary keys and referential integrity."""

from __future__ import annotations

from tablevet.rules.base import Rule, Subject

UNREADABLE_FILE = Rule(
    name="issue_unreadable_file",
    subject=Subject.FILE,
    issue_type="other",
    description="{table_name} could not be read: {read_message}",
    criterion="Every source can be read.",
    advice="Ask the sender for a complete copy.",
    when="read_status = 'error'",
    severity="'critical'",
    action="'investigate'",
)

FILE_ENCODING = Rule(
    name="issue_file_encoding",
    subject=Subject.FILE,
    issue_type="encoding_error",
    description="{table_name} is in {encoding}; read as UTF-8, {garbled_count} row(s) are garbled.",
    criterion="Files are encoded as UTF-8.",
    advice="Read the file as {encoding} and save it as UTF-8.",
    when="read_status = 'warning'",
    severity="'medium'",
    action="'reencode'",
    affected_rows="garbled_count",
    examples="garbled_samples",
)

DUPLICATE_ROWS = Rule(
    name="issue_duplicate_rows",
    subject=Subject.TABLE,
    issue_type="duplicate_rows",
    description="{duplicate_row_count} row(s) of {table_name} are copies of an earlier row.",
    criterion="No two rows are equal in every column.",
    advice="Keep the first copy of each row.",
    when="duplicate_row_count > 0",
    severity="'high'",
    action="'drop_duplicates'",
    affected_rows="duplicate_row_count",
    examples="duplicate_row_samples",
    nested_examples=True,
    needs=("duplicates",),
)

NO_PRIMARY_KEY = Rule(
    name="issue_no_primary_key",
    subject=Subject.TABLE,
    issue_type="other",
    description="No column or pair of columns identifies the rows of {table_name}.",
    criterion="A table has a complete and unique column or pair of columns.",
    advice="Find out what one row stands for, and add or repair its key.",
    when="row_count > 0 AND size(primary_key_candidates) = 0 AND key_column IS NULL",
    severity="'medium'",
    action="'investigate'",
    needs=("keys",),
)

DUPLICATE_KEYS = Rule(
    name="issue_duplicate_keys",
    issue_type="duplicate_keys",
    description="The key {column_name} does not identify rows: {repeated_count} share a value.",
    criterion="The key of a table has values, and none of them twice.",
    advice="Drop the rows that were sent twice and give the others keys of their own.",
    when="column_position = key_position AND NOT is_unique",
    severity="'critical'",
    action="'investigate'",
    affected_rows="repeated_count",
    examples="repeated_samples",
    needs=("keys",),
    examples_need=("fault_samples",),
)

ORPHAN_FOREIGN_KEY = Rule(
    name="issue_orphan_foreign_key",
    issue_type="orphan_foreign_key",
    description="In {orphan_count} row(s), {column_name} points at nothing in {to_table}.",
    criterion="Every {column_name} occurs in {to_table}.{to_column}.",
    advice="Load the absent rows of {to_table}, or set these rows aside.",
    when="orphan_count > 0",
    severity="'high'",
    action="'investigate'",
    affected_rows="orphan_count",
    examples="orphan_samples",
    needs=("links",),
    examples_need=("orphan_samples",),
)

STRUCTURE_RULES = (
    UNREADABLE_FILE,
    FILE_ENCODING,
    DUPLICATE_ROWS,
    NO_PRIMARY_KEY,
    DUPLICATE_KEYS,
    ORPHAN_FOREIGN_KEY,
)
