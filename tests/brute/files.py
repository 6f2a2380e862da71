"""Reference CSV reader built on the standard library ``csv`` module."""

import csv
import io
import sys
from functools import cached_property

from tests.brute import cells
from tests.brute.tables import Table

csv.field_size_limit(sys.maxsize)


def parse_csv_records(text, delimiter):
    return list(
        filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=delimiter))
    )


def stem(file_name):
    return file_name.rsplit(".", 1)[0]


class File:
    def __init__(self, file_id, folder, file_name, raw_bytes, landed_at=None):
        self.file_id = file_id
        self.folder = folder
        self.file_name = file_name
        self.raw = raw_bytes
        self.landed_at = landed_at
        self.name = stem(file_name)
        self.is_csv = file_name.endswith(".csv")

        is_utf8 = raw_bytes.decode("utf-8", "ignore").encode() == raw_bytes
        c1_bytes = set(raw_bytes) & set(range(0x80, 0xA0))
        self.is_fallback = not is_utf8 and not c1_bytes.isdisjoint(
            b"\x81\x8d\x8f\x90\x9d"
        )
        if is_utf8:
            self.encoding = "UTF-8" if max(raw_bytes, default=0) > 0x7F else "ASCII"
        else:
            self.encoding = (
                "Windows-1252" if c1_bytes and not self.is_fallback else "ISO-8859-1"
            )
        codec = "utf-8-sig" if is_utf8 else self.encoding

        self._sniff(raw_bytes[:20_000].decode(codec, "replace"))
        self.text = text = raw_bytes.decode(codec)
        self.records = parse_csv_records(text, self.delimiter)
        quotes_closed = parse_csv_records(text + "\nend", self.delimiter)[-1] == ["end"]
        field_counts = list(map(len, self.records))
        self.readable = (
            bool(field_counts)
            and quotes_closed
            and max(field_counts) == field_counts[0]
        )
        self.status = "error" if not self.readable else "ok" if is_utf8 else "warning"

    def _sniff(self, sample):
        def score_delimiter(delimiter):
            field_counts = list(map(len, parse_csv_records(sample, delimiter))) or [0]
            return (
                (field_counts.count(field_counts[0]), field_counts[0])
                if field_counts[0] > 1
                else (0, 0)
            )

        def get_pattern(cell):
            return "number" if cells.number(cell) is not None else len(cell)

        self.delimiter = max(",\t;|", key=score_delimiter)
        self.has_header = self.is_default = score_delimiter(self.delimiter) == (0, 0)
        if not self.is_default:
            first, *rest = parse_csv_records(sample, self.delimiter)[:22]
            valid_records = [record for record in rest if len(record) == len(first)]
            column_patterns = [
                {get_pattern(record[i]) for record in valid_records}
                for i in range(len(first))
            ]
            header_votes = [
                -1 if get_pattern(cell) in patterns else 1
                for cell, patterns in zip(first, column_patterns, strict=True)
                if len(patterns) < 2
            ]
            self.has_header = sum(header_votes) > 0

    @cached_property
    def table(self):
        first = self.records[0]
        names = [
            (cell or f"Unnamed: {i}") if self.has_header else f"col_{i}"
            for i, cell in enumerate(first)
        ]
        names = [
            f"{name}.{names[:i].count(name)}" if name in names[:i] else name
            for i, name in enumerate(names)
        ]
        rows = [
            row + [""] * (len(first) - len(row))
            for row in self.records[self.has_header :]
        ]
        return Table(self.name, names, rows)

    @property
    def malformed(self):
        lines = list(io.StringIO(self.text, newline=""))
        reader = csv.reader(lines, delimiter=self.delimiter)
        start = 0
        for fields in reader:
            text = "".join(lines[start : reader.line_num])
            line_no, start = start + 1, reader.line_num
            has_open_quote = parse_csv_records(text + "\nend", self.delimiter)[-1] != [
                "end"
            ]
            if fields and (has_open_quote or len(fields) != len(self.records[0])):
                length_fault = (
                    "extra_fields"
                    if len(fields) > len(self.records[0])
                    else "short_record"
                )
                yield {
                    "file_id": self.file_id,
                    "line_no": line_no,
                    "fault": "open_quote" if has_open_quote else length_fault,
                    "expected_fields": len(self.records[0]),
                    "found_fields": len(fields),
                    "record_text": text if has_open_quote else text.rstrip("\r\n"),
                }

    @property
    def garbled_rows(self):
        records = parse_csv_records(
            self.raw.decode("utf-8-sig", "replace"), self.delimiter
        )
        garbled_cells_by_row = (
            [cell for cell in record if "\N{REPLACEMENT CHARACTER}" in cell]
            for record in records[self.has_header :]
        )
        return list(filter(None, garbled_cells_by_row))
