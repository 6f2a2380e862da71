"""Reference implementations of value format profiling, monthly drift and schema drift."""

import unicodedata
from collections import Counter, defaultdict
from itertools import groupby

from tests.brute import cells
from tests.brute.tables import NUMERIC, Table


def _infer_format(cell):
    def mask_char(char):
        is_letter = unicodedata.category(char)[0] in "LM"
        return "9" if char in "0123456789" else "A" if is_letter else char

    runs = groupby(map(mask_char, cell.strip()))
    return "".join(symbol if symbol in "9A" else "".join(run) for symbol, run in runs)


def value_formats(column):
    by_format = defaultdict(list)
    for value in column.values:
        by_format[_infer_format(value)].append(value)
    for rank, (fmt, values) in enumerate(
        sorted(by_format.items(), key=lambda kv: -len(kv[1])), 1
    ):
        metrics = {
            "row_count": len(values),
            "share_pct": 100 * len(values) / len(column.values),
        }
        yield metrics | {"value_format": fmt, "format_rank": rank, "example": values[0]}


def monthly_drift(date_column):
    table = date_column.table
    rows_by_period = defaultdict(list)
    for row, timestamp in zip(
        table.rows, map(cells.moment, date_column.cells), strict=True
    ):
        rows_by_period[timestamp.isoformat()[:7] if timestamp else "unknown"].append(
            row
        )
    names = [column.name for column in table.columns]
    monthly_tables = {
        p: Table(table.name, names, rows_by_period[p]) for p in sorted(rows_by_period)
    }

    def get_distribution(column):
        counts = column.counts + Counter({None: column.gaps})
        return Counter(
            {value: count / len(column.cells) for value, count in counts.items()}
        )

    for name in names:
        seen, prev_period = set(), None
        for period, monthly_table in monthly_tables.items():
            column, drift = monthly_table[name], [None] * 3
            if prev_period and period != "unknown":
                curr, prev = get_distribution(column), get_distribution(
                    monthly_tables[prev_period][name]
                )
                shift = sum(abs(curr[value] - prev[value]) for value in curr | prev) / 2
                drift = [prev_period, len(column.counts.keys() - seen), shift]
            seen = seen | column.counts.keys()
            prev_period = period
            yield dict(
                zip(("previous_period", "new_value_count", "value_shift"), drift)
            ) | {
                "table_name": table.name,
                "period": period,
                "column_name": name,
                "row_count": len(column.cells),
                "null_count": column.gaps,
                "distinct_count": len(column.counts),
                "detected_type": column.detected,
            }


def schema_drift(files):
    def get_type(column):
        dtype = "numeric" if column.expected in NUMERIC else column.expected
        return dtype if column.values else None

    schemas_by_table = defaultdict(dict)
    for file in files:
        if file.is_csv and file.readable and file.has_header:
            columns = reversed(file.table.columns)
            schemas_by_table[file.name][file] = {
                "".join(c.words): get_type(c) for c in columns
            }
    for table_name, schemas in schemas_by_table.items():
        for key, file_count in Counter(
            key for schema in schemas.values() for key in schema
        ).items():
            type_counts = Counter(
                filter(None, (schema.get(key) for schema in schemas.values()))
            )
            dominant_type = min(
                type_counts, key=lambda t: (-type_counts[t], t), default=None
            )
            for file, schema in schemas.items():
                if 2 * file_count <= len(schemas):
                    deviation = key in schema and "extra"
                elif key not in schema:
                    deviation = "missing"
                else:
                    deviation = schema[key] not in (None, dominant_type) and "retyped"
                if deviation:
                    yield vars(file) | {
                        "table_name": table_name,
                        "column_key": key,
                        "deviation": deviation,
                        "found_type": schema.get(key),
                        "usual_type": dominant_type,
                        "key_files": file_count,
                        "group_files": len(schemas),
                    }
