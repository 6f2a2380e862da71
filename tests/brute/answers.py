"""Expected output rows of each built-in job for a directory of input tables."""

from collections import Counter, defaultdict
from functools import cache, cached_property

import pyarrow.parquet as pq

from tablevet.queries.inputs import EXPORTS
from tests.brute import cells, changes
from tests.brute.datasets import (
    SEVERITY_PENALTIES,
    PROPOSAL_LISTS,
    Dataset,
    find_file_issues,
    rank_issues,
    count_invalid_proposals,
)
from tests.brute.files import File, stem
from tests.brute.tables import Table

# Jobs with one row per profiled column, mapped to the field that must be non-null to include it.
_PROFILE_VIEWS = {
    "null_profile": "row_count",
    "cardinality_profile": "row_count",
    "infer_types": "row_count",
    "semantic_roles": "row_count",
    "nonconforming_values": "row_count",
    "sample_values": "row_count",
    "column_profile": "row_count",
    "numeric_summary": "number_count",
    "quartiles": "number_count",
    "iqr_outliers": "number_count",
    "date_summary": "invalid_date_count",
    "text_profile": "min_length",
}
_NAME_COLUMNS = """trade_customers.company_name trade_customers.city trade_customers.country
    products.product_name"""


def resolve_hierarchy(parents):
    """Yield each key in a {key: parent} mapping with its outcome, top-level key and depth."""
    for key in parents:
        path = {key: None}
        while (
            parent := parents[next(reversed(path))]
        ) in parents and parent not in path:
            path[parent] = None
        if parent in path:
            yield key, "cycle" if parent == key else "into_cycle", None, None
        else:
            yield key, "orphan" if parent else "root", next(reversed(path)), len(
                path
            ) - 1


def clusters(column):
    """Cluster near-duplicate spellings and case variants, listing the most frequent first."""
    labels = {
        spelling: spelling.lower() for spelling, _ in column.spellings.most_common()
    }
    for a, b, _ in column.near_copies:
        labels = {
            s: labels[a] if label == labels[b] else label for s, label in labels.items()
        }
    groups = defaultdict(list)
    for spelling, label in labels.items():
        groups[label].append(spelling)
    return [group for group in groups.values() if group[1:]]


def _as_text(value):
    if isinstance(value, float):
        return repr(value).replace("inf", "Infinity")
    return None if value is None else str(value)


def _column_identifiers(column):
    return {"table_name": column.table.name, "column_name": column.name}


@cache
def answers_for(data_dir):
    return ExpectedResults(data_dir)


class ExpectedResults:
    def __init__(self, data_dir):
        self.data_dir = data_dir

    def rows(self, job):
        """Return a job's expected rows as dicts, which may have more fields than its output."""
        if hasattr(self, job):
            return list(getattr(self, job)())
        if job in _PROFILE_VIEWS:
            profiles = (column.profile for column in self.trade.columns)
            return [
                profile
                for profile in profiles
                if profile[_PROFILE_VIEWS[job]] is not None
            ]
        assert job.startswith("issue_"), job
        return [issue for issue in self.trade.findings if issue["rule_name"] == job]

    def read(self, name):
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    @cached_property
    def tables(self):
        tables = {}
        for name in EXPORTS:
            data = (
                pq.read_table(f"{self.data_dir}/{name}.parquet")
                .sort_by("row_seq")
                .to_pydict()
            )
            row_seqs = data.pop("row_seq")
            tables[name] = Table(
                name, data, list(zip(*data.values(), strict=True)), row_seqs
            )
        return tables

    @cached_property
    def trade(self):
        return Dataset(self.tables.values())

    @cached_property
    def files(self):
        return [File(**row) for row in self.read("landed_files")]

    @cached_property
    def folders(self):
        folders = defaultdict(list)
        for file in self.files:
            folders[file.folder] += [file] * file.is_csv
        return folders

    @cached_property
    def reviewed(self):
        return list(self.trade.reviewed_findings(self.read("table_reviews")))

    def columns(self, names):
        return [
            self.tables[name.split(".")[0]][name.split(".")[1]]
            for name in names.split()
        ]

    def located(self, names):
        for column in self.columns(names):
            for row_seq, cell in zip(column.table.row_seqs, column.cells, strict=True):
                yield _column_identifiers(column) | {"row_seq": row_seq}, cell

    def mark_missing(self):
        for table in (self.tables["trade_orders"], self.tables["trade_customers"]):
            for row_seq, row in zip(table.row_seqs, table.rows, strict=True):
                missing_cols = [
                    c.name for c in table.columns if cells.missing(row[c.position])
                ]
                ids = {"table_name": table.name, "row_seq": row_seq}
                yield ids | {
                    "missing_columns": missing_cols,
                    "missing_count": len(missing_cols),
                }

    def classify_values(self):
        for column in (
            self.tables["trade_orders"].columns + self.tables["shipment_scans"].columns
        ):
            for value, count in column.counts.items():
                type_info = {
                    "value_kind": cells.kind(value),
                    "date_format": cells.layout(value),
                }
                yield _column_identifiers(column) | {
                    "raw_value": value,
                    "row_count": count,
                } | type_info

    def parse_dates(self):
        names = """trade_orders.order_date trade_orders.required_date trade_orders.shipped_date
            trade_orders.payment_due shipment_scans.scanned_at"""
        return [
            ids | {"parsed_at": cells.moment(cell)} for ids, cell in self.located(names)
        ]

    def parse_numbers(self):
        names = (
            "order_details.unit_price trade_orders.freight shipment_scans.gross_weight"
        )
        for ids, cell in self.located(names):
            number = cells.number(cell)
            status = (
                "missing"
                if cells.missing(cell)
                else "invalid" if number is None else "number"
            )
            yield ids | {"number_value": number, "parse_status": status}

    def normalize_keys(self):
        order_details = self.tables["order_details"]
        for seq, row in zip(order_details.row_seqs, order_details.rows, strict=True):
            yield {
                "row_seq": seq,
                "order_key": cells.key(row[0]),
                "product_key": cells.key(row[1]),
            }

    def type_distribution(self):
        for column in self.trade.columns:
            for value_type, count in column.kinds.items():
                yield _column_identifiers(column) | {
                    "value_kind": value_type,
                    "row_count": count,
                }

    def case_variants(self):
        for column in self.trade.columns:
            for lower, group in column.variants.items():
                count = sum(map(column.spellings.get, group))
                yield _column_identifiers(column) | {
                    "lower_value": lower,
                    "spellings": group,
                    "row_count": count,
                }

    def top_values(self):
        for column in self.trade.columns:
            for rank, (value, count) in enumerate(column.counts.most_common(5), 1):
                yield _column_identifiers(column) | {
                    "value_rank": rank,
                    "raw_value": value,
                    "row_count": count,
                }

    def profile_typed_tables(self):
        for name in ("customer", "part", "orders", "lineitem", "events", "documents"):
            source = pq.read_table(f"{self.data_dir}/{name}.parquet")
            rows = [list(map(_as_text, row.values())) for row in source.to_pylist()]
            yield from (
                column.profile
                for column in Table(name, source.column_names, rows).columns
            )

    def duplicate_rows(self):
        for table in self.trade.tables:
            for seqs in table.copies.values():
                seq_range = {"first_row_seq": seqs[0], "last_row_seq": seqs[-1]}
                counts = {"copy_count": len(seqs), "surplus_count": len(seqs) - 1}
                yield {"table_name": table.name} | seq_range | counts

    def single_key_candidates(self):
        for table in self.trade.tables:
            for rank, column in enumerate(table.single_keys, 1):
                yield _column_identifiers(column) | {
                    "is_id_like": column.id_like,
                    "candidate_rank": rank,
                }

    def composite_key_candidates(self):
        for table in self.trade.tables:
            for rank, (a, b) in enumerate(table.composite_keys, 1):
                pair = {"first_column": a.name, "second_column": b.name}
                yield {"table_name": table.name, "candidate_rank": rank} | pair

    def reference_key(self):
        for table in self.trade.tables:
            basis = "first_column" if table.columns[0].id_like else "unique_column"
            name, basis = (table.key.name, basis) if table.key else (None, "none")
            yield {"table_name": table.name, "key_column": name, "key_basis": basis}

    def table_profile(self):
        for table, score in zip(self.trade.tables, self.trade.scores(), strict=True):
            keys = [[column] for column in table.single_keys] + table.composite_keys
            yield score | {
                "primary_key_candidates": [[c.name for c in key] for key in keys]
            }

    def key_containment(self):
        return [
            pair for column in self.trade.columns for pair in self.trade.pairs(column)
        ]

    def relationships(self):
        return self.trade.links.values()

    foreign_key_discovery = orphan_keys = relationships
    table_quality_scores = profile_csv_exports = table_profile

    def foreign_key_roles(self):
        scores = {
            score["table_name"]: score["quality_score"] for score in self.trade.scores()
        }
        issues = self.profile_dataset()
        for column in self.trade.columns:
            relationship = self.trade.links.get(column, {})
            role = self.trade.role(column)
            include_values = role in ("category", "text")
            yield column.profile | {
                "profiled_role": column.role,
                "semantic_role": role,
                "to_table": relationship.get("to_table"),
                "is_self_reference": relationship.get("is_self_reference", False),
                "relationship_id": relationship.get("relationship_id"),
                "quality_score": scores[column.table.name],
                "issue_ids": [
                    i["issue_id"]
                    for i in issues
                    if _column_identifiers(column).items() <= i.items()
                ],
                "examples": ", ".join(cells.firsts(column.values, 3)),
                "distinct_values": (
                    cells.firsts(column.values, 80) if include_values else None
                ),
                "range_min": column.profile["min_value"],
                "range_max": column.profile["max_value"],
            }

    report_json_sink = report_views = review_digest = foreign_key_roles

    def hierarchy_check(self):
        keys, managers = self.columns("employees.employee_id employees.reports_to")
        parents = {}
        for key, manager in zip(keys.cells, managers.cells, strict=True):
            parents.setdefault(cells.key(key), cells.key(manager))
        parents.pop(None, None)
        fields = ("employee_key", "outcome", "top_key", "depth")
        return [
            dict(zip(fields, row, strict=True)) for row in resolve_hierarchy(parents)
        ]

    def profile_dataset(self):
        return rank_issues(self.trade.findings)

    def profile_dataset_reviewed(self):
        return rank_issues(self.reviewed)

    def priority_issues(self):
        return [
            issue
            for issue in self.profile_dataset()
            if SEVERITY_PENALTIES[issue["severity"]] >= 5
        ][:25]

    def issue_counts(self):
        counts = Counter(
            {
                ("total", "all"): 0,
                **{("severity", name): 0 for name in SEVERITY_PENALTIES},
            }
        )
        for issue in self.trade.findings:
            counts["total", "all"] += 1
            counts.update((field, issue[field]) for field in ("severity", "issue_type"))
        for (breakdown, label), count in counts.items():
            yield {"breakdown": breakdown, "label": label, "issues_count": count}

    def run_summary(self):
        return [self.trade.summary()]

    def flagged_cells(self):
        for issue in self.trade.findings:
            yield from (
                issue | {"row_seq": seq, "raw_value": cell}
                for seq, cell in issue["flagged"]
            )

    def validate_reviews(self):
        reviews = {review["review_id"]: review for review in self.read("table_reviews")}
        for review in reviews.values():
            yield review | {
                "proposal_count": sum(
                    len(review[name] or ()) for name in PROPOSAL_LISTS
                ),
                "invalid_count": count_invalid_proposals(review),
                "is_valid": not count_invalid_proposals(review),
            }

    def apply_role_corrections(self):
        return self.trade.corrected_roles(self.read("table_reviews"))

    def apply_missing_waivers(self):
        return [
            issue for issue in self.reviewed if issue["issue_type"] == "missing_values"
        ]

    def verify_suspected_values(self):
        return [issue for issue in self.reviewed if issue["detected_by"] == "llm"]

    def model_review_status(self):
        def count_by_table(rows, field):
            return Counter(
                row["table_name"] for row in rows if row.get(field) is not None
            )

        reviews = self.rows("validate_reviews")
        reviewed = {
            row["table_name"] for row in reviews if row["is_valid"]
        } & self.tables.keys()
        counts = {
            "answers_count": count_by_table(reviews, "review_id"),
            "rejected_count": count_by_table(
                (r for r in reviews if not r["is_valid"]), "review_id"
            ),
            "roles_changed": count_by_table(
                self.apply_role_corrections(), "role_source"
            ),
            "gaps_waived": count_by_table(
                self.apply_missing_waivers(), "waiver_reason"
            ),
            "issues_added": count_by_table(
                self.verify_suspected_values(), "detected_by"
            ),
        }
        for before, after in zip(self.trade.scores(), self.trade.scores(self.reviewed)):
            name = before["table_name"]
            yield {
                field: table_counts[name] for field, table_counts in counts.items()
            } | {
                "table_name": name,
                "is_reviewed": name in reviewed,
                "score_before": before["quality_score"],
                "score_after": after["quality_score"],
                "model_enabled": True,
                "model_name": "recorded",
                "tables_reviewed": len(reviewed),
                "model_status": (
                    "ok" if len(reviewed) == len(self.tables) else "partial"
                ),
            }

    def value_formats(self):
        return [
            _column_identifiers(c) | row
            for c in self.trade.columns
            for row in changes.value_formats(c)
        ]

    def monthly_profile_drift(self):
        for date_column in self.columns(
            "trade_orders.order_date shipment_scans.scanned_at"
        ):
            yield from changes.monthly_drift(date_column)

    def delivery_schema_drift(self):
        return changes.schema_drift(self.files)

    def malformed_records(self):
        return [record for file in self.files for record in file.malformed]

    def publish_folder_reports(self):
        for folder, files in self.folders.items():
            files = sorted(files, key=lambda file: file.file_name)
            dataset = Dataset.of_files(files)
            issues, scores = list(rank_issues(dataset.findings)), list(dataset.scores())
            sections = {
                "files": [(file.file_name, len(file.raw)) for file in files],
                "tables": [
                    (table["table_name"], table["row_count"]) for table in scores
                ],
                "issues": [
                    (issue["issue_id"], issue["affected_pct"]) for issue in issues
                ],
                "severities": [
                    (s, sum(i["severity"] == s for i in issues))
                    for s in SEVERITY_PENALTIES
                ],
                "scores": [
                    (table["table_name"], table["quality_score"]) for table in scores
                ],
                "artifacts": [("json_report", None), ("markdown_report", None)],
            }
            for section, items in sections.items():
                for item_no, (name, metric) in enumerate(items, 1):
                    item = {
                        "folder": folder,
                        "report_part": section,
                        "item_no": item_no,
                    }
                    yield item | {
                        "item_name": name,
                        "json_figure": metric,
                        "page_figure": metric,
                    }

    def similar_values(self):
        for column in self.columns(_NAME_COLUMNS):
            for a, b, similarity in column.near_copies:
                counts = {
                    "first_count": column.spellings[a],
                    "second_count": column.spellings[b],
                }
                pair = {"first_value": a, "second_value": b, "similarity": similarity}
                yield _column_identifiers(column) | pair | counts

    def typo_clusters(self):
        for column in self.columns(_NAME_COLUMNS):
            for group in clusters(column):
                cluster = _column_identifiers(column) | {
                    "suggested_value": group[0],
                    "cluster_size": len(group),
                }
                for value in group:
                    yield cluster | {
                        "member_value": value,
                        "row_count": column.spellings[value],
                    }

    def read_status_audit(self):
        for file in self.files:
            yield vars(file) | {
                "read_status": file.status,
                "is_utf8_compatible": file.encoding in ("ASCII", "UTF-8"),
                "row_count": len(file.table.rows) if file.readable else None,
                "column_count": len(file.table.columns) if file.readable else None,
                "table_name": file.name,
                "relative_path": f"{file.folder}/{file.file_name}",
                "size_bytes": len(file.raw),
            }

    encoding_audit = delimiter_audit = header_audit = read_status_audit

    def file_catalog(self):
        return [file for file in self.read_status_audit() if file["is_csv"]]

    def file_columns(self):
        return [
            (f, column) for f in self.files if f.readable for column in f.table.columns
        ]

    def raw_csv_scan(self):
        for file, column in self.file_columns():
            ids = _column_identifiers(column) | {
                "file_id": file.file_id,
                "column_position": column.position,
            }
            for record_no, cell in enumerate(column.cells, 1):
                yield ids | {"record_no": record_no, "cell_text": cell}

    def file_column_profile(self):
        return [
            column.profile | {"file_id": file.file_id}
            for file, column in self.file_columns()
        ]

    def column_name_hints(self):
        files_by_column, columns = defaultdict(set), {}
        for file, column in self.file_columns():
            files_by_column[column.name].add(file)
            columns[column.name] = column
        for name, column in columns.items():
            yield {
                "column_name": name,
                "file_count": len(files_by_column[name]),
                "name_words": column.words,
                "last_word": column.last_word,
                "is_id_like": column.id_like,
                "is_reference_like": column.reference_like,
            }

    def issue_unreadable_file(self):
        return [
            issue
            for file in self.files
            if not file.readable
            for issue in find_file_issues(file)
        ]

    def issue_file_encoding(self):
        return [
            issue
            for file in self.files
            if file.readable
            for issue in find_file_issues(file)
        ]

    def folder_relationships(self):
        for folder, files in self.folders.items():
            relationships = Dataset.of_files(files).links
            yield from (rel | {"folder": folder} for rel in relationships.values())

    def profile_csv_folders(self):
        for folder, files in self.folders.items():
            yield from (
                i | {"folder": folder}
                for i in rank_issues(Dataset.of_files(files).findings)
            )

    def folder_summaries(self):
        for folder, files in self.folders.items():
            yield Dataset.of_files(files).summary() | {"folder": folder}

    def profile_requested_files(self):
        for request in self.read("profile_requests"):
            files_by_name = {
                f.file_name: f for f in self.files if f.folder == request["folder"]
            }
            names = set(request["file_names"] or ()) - {None}
            names = names or {
                name for name, file in files_by_name.items() if file.is_csv
            }
            files = [file for name, file in files_by_name.items() if name in names]
            missing_tables = map(stem, names - files_by_name.keys())
            yield request | Dataset.of_files(files, missing_tables).summary()

    def stream_file_intake(self):
        for folder, files in self.folders.items():
            status_counts = Counter(file.status for file in files)
            if files:
                yield {
                    "folder": folder,
                    "files_count": len(files),
                    "warning_count": status_counts["warning"],
                    "error_count": status_counts["error"],
                    "total_bytes": sum(len(file.raw) for file in files),
                    "total_rows": sum(
                        len(file.table.rows) for file in files if file.readable
                    ),
                    "last_landed_at": max(file.landed_at for file in files),
                    "ready_for_cleaning": not status_counts["error"],
                }

    def stream_column_profile(self):
        for column in filter(
            lambda column: column.cells, self.tables["order_details"].columns
        ):
            numbers = [x for x in map(cells.number, column.values) if x is not None]
            yield column.profile | {
                "number_count": len(numbers),
                "negative_count": sum(x < 0 for x in numbers),
                "min_value": min(numbers, default=None),
                "max_value": max(numbers, default=None),
                "mean_value": sum(numbers) / len(numbers) if numbers else None,
            }

    def stream_daily_quality(self):
        scans = self.tables["shipment_scans"]
        rows_by_day = defaultdict(list)
        order_idx = scans["order_id"].position
        weight_idx = scans["gross_weight"].position
        for row in scans.rows:
            if timestamp := cells.moment(row[0]):
                rows_by_day[timestamp.date()].append(tuple(cell or "" for cell in row))
        for day, rows in rows_by_day.items():
            weights = [
                row[weight_idx] for row in rows if not cells.missing(row[weight_idx])
            ]
            yield {
                "scan_day": day,
                "row_count": len(rows),
                "missing_order_count": sum(
                    cells.missing(row[order_idx]) for row in rows
                ),
                "bad_weight_count": sum(cells.number(cell) is None for cell in weights),
                "duplicate_row_count": len(rows) - len(set(rows)),
            }

    def stream_duplicate_keys(self):
        orders = self.tables["trade_orders"]
        rows_by_key = defaultdict(dict)
        for row_seq, row in zip(orders.row_seqs, orders.rows, strict=True):
            rows_by_key[row[0]][row_seq] = tuple(cell or "" for cell in row)
        for key, rows in rows_by_key.items():
            if len(rows) > 1 and not cells.missing(key):
                counts = {
                    "row_count": len(rows),
                    "version_count": len(set(rows.values())),
                }
                seq_range = {"first_row_seq": min(rows), "last_row_seq": max(rows)}
                yield {"order_id": key} | counts | seq_range

    def stream_orphan_rows(self):
        for name, parent in (("order_id", "trade_orders"), ("product_id", "products")):
            valid_keys = {None, *self.tables[parent][name].keys}
            for ids, cell in self.located(f"order_details.{name}"):
                if cells.key(cell) not in valid_keys:
                    yield ids | {"to_table": parent, "orphan_key": cells.key(cell)}
