"""Column expressions for parsing list files: encoding, header, records and fields.

Spark's CSV reader requires the same encoding, header position and column order for all files, but
these vary between list files. These expressions detect all three per file, inside the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_SEARCH_LINES = 15

# Field values that are parsed as null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Patterns that map lowercase header labels to columns. The first match takes precedence.
LABEL_PATTERNS = {
    "numero_imovel": r"(?s)\A(?=.*n).*im[óo]vel",
    "uf": r"\Auf\z",
    "cidade": "cidade",
    "bairro": "bairro",
    "endereco": "endere",
    "preco": "pre[çc]o",
    "valor_avaliacao": "avalia",
    "desconto": "desconto",
    "modalidade": "modalidade",
    "link": "link",
    "descricao": "descri",
}

# Windows-1252 differs from Latin-1 only in bytes 0x80 to 0x9F, five of which it leaves undefined.
_CP1252_C1_BLOCK = {
    chr(code): bytes([code]).decode("cp1252", "ignore") for code in range(0x80, 0xA0)
}
_UNDEFINED_BYTES = [
    char.encode("latin-1") for char, decoded in _CP1252_C1_BLOCK.items() if not decoded
]
_CP1252_REMAPPED = {
    char: decoded for char, decoded in _CP1252_C1_BLOCK.items() if decoded
}

# All repetitions are possessive, so matching takes linear time and constant stack space for any file size.
_SPACE = r"[\s\x1c-\x1f]"
_QUOTED = r'"(?:[^"]++|"")*+"'
_WELL_FORMED_FIELDS = rf'(?:(?:{_QUOTED}|(?!")[^;\n]*+);)*+'
_REST_OF_LINE = r"(?:[^\r\n]++|\r(?!\n))*+"
_LAST_FIELD = rf'(?:{_QUOTED}{_REST_OF_LINE}|"(?s:.*+)|{_REST_OF_LINE})'
_BLANK_LINES = rf"(?:[{_SPACE}&&[^\n]]*+\n)*+(?!{_SPACE}*+\z)"
_LABELS = rf'(?>{_WELL_FORMED_FIELDS}(?:{_QUOTED}|(?!"){_REST_OF_LINE})(?=\r?\n|\z)|{_REST_OF_LINE})'
_HEADER = rf"(?U)\A{_BLANK_LINES}({_LABELS})"
_SKIP_HEADER = rf"(?:(?!\A)|{_BLANK_LINES}{_LABELS}\r?\n)"
_RECORD = rf"(?U)\G{_SKIP_HEADER}{_BLANK_LINES}({_WELL_FORMED_FIELDS}{_LAST_FIELD})(?:\r?\n|\z)"
_FIELD = rf"\G({_QUOTED}|[^;]*+);"


def is_latin1(payload: Column) -> Column:
    """Check whether the payload contains a byte that is undefined in Windows-1252."""
    return F.array_contains(
        F.array(*(F.contains(payload, F.lit(byte)) for byte in _UNDEFINED_BYTES)), True
    )


def decode_windows(payload: Column) -> Column:
    """Decode as Windows-1252, falling back to Latin-1 for the whole payload if any byte is undefined."""
    latin1 = F.decode(payload, "ISO-8859-1")
    pieces = F.regexp_extract_all(latin1, F.lit(r"(?s)[^\x80-\x9f]++|."), 0)
    return F.when(is_latin1(payload), latin1).otherwise(
        F.array_join(F.transform(pieces, _remap_cp1252), "")
    )


def is_utf8(payload: Column) -> Column:
    """Check whether the payload is valid UTF-8 and contains non-ASCII characters."""
    text = payload.cast("string")
    return F.is_valid_utf8(text) & (F.length(text) < F.octet_length(payload))


def decode_utf8(payload: Column) -> Column:
    """Decode as UTF-8 and strip any leading byte order mark."""
    return F.regexp_replace(F.make_valid_utf8(payload.cast("string")), r"\A\uFEFF", "")


def split_leading_lines(text: Column) -> Column:
    """Split off the lines to search for a header, leaving the remaining text as the last element."""
    return F.split(text, "\n", HEADER_SEARCH_LINES + 1)


def find_header_position(lines: Column) -> Column:
    """Return the 1-based position of the first leading line that matches the header pattern, or 0 if none does."""
    matches = F.transform(
        F.slice(lines, 1, HEADER_SEARCH_LINES),
        lambda line: F.lower(line).rlike(r"(?s)\A(?=.*;)(?=.*uf).*im[óo]vel"),
    )
    return F.array_position(matches, True).cast("int")


def column_named(label: Column) -> Column:
    """Map a stripped, lowercase header label to its listing column name, or null if it is unknown."""
    return F.coalesce(
        *(
            F.when(label.rlike(pattern), name)
            for name, pattern in LABEL_PATTERNS.items()
        )
    )


def extract_header(body: Column) -> Column:
    """Return the first record (only its first line if quoting is malformed), or an empty string if there is none."""
    return F.regexp_extract(body, _HEADER, 1)


def extract_records(body: Column) -> Column:
    """Extract the records after the header, skipping blank lines and preserving multiline quoted fields."""
    return F.regexp_extract_all(body, F.lit(_RECORD), 1)


def has_broken_quote(record: Column) -> Column:
    """Check whether a record has an unclosed quote or text after a closing quote."""
    return record.contains('"') & ~F.concat(record, F.lit(";")).rlike(
        rf"\A{_WELL_FORMED_FIELDS}\z"
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them. Most records have no quotes and use a plain split."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(";")), F.lit(_FIELD), 1
    )
    return F.when(
        record.contains('"'), F.transform(quote_aware_fields, _unquote)
    ).otherwise(F.split(record, ";"))


def field_value(field: Column) -> Column:
    """Return the field's text, or null if it is a null token."""
    return F.when(~field.isin(*NULL_TOKENS), field)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED}\z"), unquoted
    ).otherwise(field)


def _remap_cp1252(piece: Column) -> Column:
    """Remap Latin-1 control characters to their Windows-1252 equivalents.

    `translate` is slow per character, so it only runs on pieces that could be a remapped character.
    """
    translated = F.translate(
        piece, "".join(_CP1252_REMAPPED), "".join(_CP1252_REMAPPED.values())
    )
    return F.when(F.octet_length(piece) == 2, translated).otherwise(piece)
