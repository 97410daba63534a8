"""Character-by-character reference parser for list files, used to validate the Spark expressions."""

import re
from dataclasses import dataclass
from datetime import timedelta

from lotledger.ingest.list_format import NULL_TOKENS
from lotledger.schema import ASSET_KEY, LISTING_COLUMNS, NUMERIC_COLUMNS
from tests.support import read_table


@dataclass
class ListFile:
    fetch: dict
    encoding: str
    header_line: int | None
    labels: list[str]
    records: list[list[str] | None]

    @property
    def columns(self):
        return [resolve_column_name(label) for label in self.labels]

    def value(self, fields, column):
        index = self.columns.index(column) if column in self.columns else len(fields)
        return (
            fields[index]
            if index < len(fields) and fields[index] not in NULL_TOKENS
            else None
        )

    def classified(self):
        """Yield each record's number, fields and rejection reason (None if valid)."""
        for record_no, fields in enumerate(
            self.records if ASSET_KEY in self.columns else [], 1
        ):
            if fields is None:
                yield record_no, fields, "broken_quote"
            elif len(fields) > len(self.labels):
                yield record_no, fields, "too_many_fields"
            else:
                yield record_no, fields, (
                    None if (self.value(fields, ASSET_KEY) or "").strip() else "no_key"
                )

    def keyed(self):
        return [
            {
                "record_no": record_no,
                **{name: self.value(fields, name) for name in LISTING_COLUMNS},
            }
            for record_no, fields, reason in self.classified()
            if reason is None
        ]

    def listings(self):
        rows = self.keyed()
        backfill = (
            {"uf": self.fetch["source_uf"]}
            if all(row["uf"] is None for row in rows)
            else {}
        )
        for row in rows:
            row |= backfill
            yield self.fetch | row | {
                name: (
                    to_number(row[name])
                    if name in NUMERIC_COLUMNS
                    else row[name] and row[name].strip()
                )
                for name in LISTING_COLUMNS
            }


def resolve_column_name(label):
    if "n" in label and ("imóvel" in label or "imovel" in label):
        return ASSET_KEY
    if label == "uf":
        return "uf"
    stems = "cidade bairro endere preço preco avalia desconto modalidade link descri".split()
    stem = next((stem.replace("ç", "c") for stem in stems if stem in label), None)
    return stem and next(name for name in LISTING_COLUMNS if stem in name)


def to_number(text):
    numeric_chars = "".join(char for char in text or "" if char in "0123456789,.-")
    integer_part, comma, fraction = numeric_chars.partition(",")
    normalized = (
        f"{integer_part.replace('.', '')}.{fraction.replace('.', '')}"
        if comma
        else numeric_chars
    )
    return (
        float(normalized) if re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", normalized) else None
    )


def split_records(text):
    """Split CSV text into lists of fields, using None for records with malformed quoting."""
    records = []
    fields = []
    field = ""
    raw_record = ""
    state = "start"
    for char in [*re.findall(r"\r\n|.", text, re.DOTALL), None]:
        if state == "quoted" and char is not None:
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char in ("\n", "\r\n", None):
            if raw_record.strip():
                records.append(
                    None if state in ("quoted", "broken") else [*fields, field]
                )
            fields = []
            field = ""
            raw_record = ""
            state = "start"
            continue
        elif state == "broken":
            pass
        elif char == ";":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char == '"' and state != "plain":
            field = field + '"' * (state == "closed")
            state = "quoted"
        else:
            field = field + char
            state = "broken" if state == "closed" else "plain"
        raw_record += char
    return records


def parse_file(fetch, encoding=None):
    payload = fetch["payload"]
    encoding = encoding or (
        "latin1" if set(payload) & {0x81, 0x8D, 0x8F, 0x90, 0x9D} else "cp1252"
    )
    lines = payload.decode(encoding).split("\n")
    normalized_lines = (line.lower().replace("imóvel", "imovel") for line in lines[:15])
    header_line = next(
        (
            i
            for i, line in enumerate(normalized_lines)
            if all(token in line for token in (";", "uf", "imovel"))
        ),
        None,
    )
    start_line = header_line or next(
        (i for i, line in enumerate(lines) if line.strip()), None
    )
    if start_line is None:
        return ListFile(fetch, encoding, None, [], [])
    header, *records = split_records("\n".join(lines[start_line:]))
    if header is None:
        header, records = lines[start_line].split(";"), split_records(
            "\n".join(lines[start_line + 1 :])
        )
    return ListFile(
        fetch,
        encoding,
        header_line,
        [label.strip().lower() for label in header],
        records,
    )


def accepted(data_dir):
    fetches = read_table(data_dir, "raw_files")
    return [
        row
        for row in fetches
        if row["http_status"] == 200 and len(row["payload"] or "") > 200
    ]


def parse_files(data_dir):
    return [parse_file(fetch) for fetch in accepted(data_dir)]


def records_by_asset(data_dir):
    """Group typed records by run and asset, ordered by source rank, file ID and record number."""
    source_ranks = {
        row["uf"]: row["source_rank"] for row in read_table(data_dir, "state_sources")
    }
    rows = [
        row
        for file in parse_files(data_dir)
        for row in file.listings()
        if row["source_uf"] in source_ranks
    ]
    groups = {}
    for row in sorted(
        rows,
        key=lambda row: (
            source_ranks[row["source_uf"]],
            row["file_id"],
            row["record_no"],
        ),
    ):
        groups.setdefault((row["run_id"], row[ASSET_KEY]), []).append(row)
    return groups


def run_times(data_dir):
    runs = sorted(
        read_table(data_dir, "scrape_runs"),
        key=lambda run: (run["started_utc"], run["run_id"]),
    )
    return {
        run["run_id"]: run["started_utc"].replace(microsecond=0) - timedelta(hours=3)
        for run in runs
    }


def snapshot_rows(data_dir):
    times_by_run = run_times(data_dir)
    return [
        records[0]
        | {
            "observed_at": times_by_run[run_id],
            "observed_date": times_by_run[run_id].date(),
        }
        for (run_id, _), records in records_by_asset(data_dir).items()
        if run_id in times_by_run
    ]
