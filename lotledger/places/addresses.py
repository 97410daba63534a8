"""Parse free-text Brazilian addresses into standardized components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import fold, empty_to_null

# Address keywords. Each tuple lists the canonical spelling first, followed by its common variants.
STREET_TYPES = (
    ("RUA", "R"),
    ("AVENIDA", "AV", "AVE", "AVDA"),
    ("ALAMEDA", "AL"),
    ("TRAVESSA", "TV", "TRAV"),
    ("ESTRADA", "EST", "ESTR"),
    ("PRACA", "PC", "PCA"),
    ("PRAIA",),
    ("RODOVIA", "ROD"),
    ("LARGO", "LG", "LGO"),
    ("VIA",),
    ("VIELA",),
    ("VILA", "VL"),
    ("BECO",),
)
UNIT_TYPES = (
    ("APTO", "APARTAMENTO", "APT", "AP"),
    ("CASA", "CS"),
    ("SALA", "SL"),
    ("LOJA", "LJ"),
    ("UNIDADE", "UNID"),
)
PLOT_PARTS = {
    "kilometre": ("KM",),
    "city_block": ("QUADRA", "QDA", "QD"),
    "lot": ("LOTE", "LT"),
    "block": ("BLOCO", "BLC", "BL", "TORRE"),
}
NUMBER_WORDS = ("NUMERO", "NUM", "NR", "NO", "N")

# Short street types are one edit away from many real words. For the long ones, the exclusions list all such words.
_MIN_TYPO_CORRECTION_LENGTH = 7
_TYPO_CORRECTION_EXCLUSIONS = (
    "AVENIDAS",
    "ALAMEDAS",
    "ALMEDA",
    "TRAVESSAS",
    "TRAVESSAO",
    "TRAVESSIA",
    "TRAVESSO",
    "ATRAVESSA",
    "ESTRADAS",
    "ESTRADAO",
    "ESTRADO",
    "ESTADA",
    "ESTIRADA",
    "ESTRIADA",
    "ESTRAGA",
    "ENTRADA",
    "RODOVIAS",
)

_UNIT_WORDS = [word for words in UNIT_TYPES for word in words]
_PART_WORDS = [*_UNIT_WORDS, *(word for words in PLOT_PARTS.values() for word in words)]
_NO_NUMBER_MARKER_PATTERN = r"\b(?:S ?NO?|SEM NUMERO)\b"

# Patterns for parsing "street, number, complement", in priority order.
_PREFIXED_NUMBER_PATTERN = (
    rf"\A(.*?)\b(?:{'|'.join(NUMBER_WORDS)}) ?0*(\d+[A-Z]?)\b(.*)"
)
_HOUSE_NUMBER_PATTERN = r"0*(\d+[A-Z]?)\b(?! D[AEO]S? | ANDAR\b)"
_NUMBER_AFTER_COMMA_PATTERN = rf"\A([^,|]+), {_HOUSE_NUMBER_PATTERN}(.*)"
_BARE_NUMBER_PATTERN = rf"\A([^,|]+?) {_HOUSE_NUMBER_PATTERN}(?! \d+\b(?! ANDAR\b))(.*)"
_STREET_ONLY_PATTERN = r"\A([^,|]*)()(.*)"


def standardize_addresses(df: DataFrame, address_col: str = "endereco") -> DataFrame:
    """Add address components and `standard_address`, in uppercase without accents or abbreviations.

    The components are `street_type`, `street_name`, `house_number`, `kilometre`, `city_block`, `lot`, `block`,
    `unit_type`, `unit` and an optional `complement`. A number before a comma is part of the street name if another
    number follows the comma. Street types are corrected for a doubled letter, and long ones for any single-character
    typo. `address_status` is `complete` if the components identify a plot, `street_only` if only the street is
    known, and otherwise `unreadable` or `missing`.
    """
    normalized = F.col("_words")
    remainder = F.col("_rest")
    without_type = F.when(F.col("street_type").isNull(), normalized).otherwise(
        F.regexp_replace(normalized, r"\A\S+ ?", "")
    )
    # Replace recognized components with pipes, which then separate the street from the complement.
    unparsed = F.regexp_replace(
        without_type, f"{_part_pattern(_PART_WORDS)}|{_NO_NUMBER_MARKER_PATTERN}", "|"
    )
    street_name, house_number, complement = (
        empty_to_null(F.trim(F.col("_pieces")[index])) for index in range(3)
    )
    components = {
        "street_name": street_name,
        "house_number": house_number,
        **{
            name: _extract_part_value(normalized, spellings)
            for name, spellings in PLOT_PARTS.items()
        },
        "unit_type": _lookup_canonical_word(
            F.regexp_extract(normalized, _part_pattern(_UNIT_WORDS), 1), UNIT_TYPES
        ),
        "unit": _extract_part_value(normalized, _UNIT_WORDS),
        "complement": complement,
    }
    return (
        df.withColumn("_words", _normalize_address_text(F.col(address_col)))
        .withColumn(
            "street_type", _parse_street_type(F.substring_index(normalized, " ", 1))
        )
        .withColumn("_rest", unparsed)
        .withColumn("_pieces", _split_street_address(normalized, remainder))
        .withColumns(components)
        .withColumns(
            {
                "standard_address": _format_standard_address(),
                "address_status": _address_status(normalized),
            }
        )
        .drop("_words", "_rest")
    )


def _normalize_address_text(address: Column) -> Column:
    """Normalize the address, preserving commas and keeping road codes such as `BR-116` as a single token.

    Corrections that depend on punctuation run first: thousands separators (`1.200`) and a mistyped `N.` or `APTO`.
    """
    keyword_pattern = "|".join([*_PART_WORDS, "KM"])
    corrections = {
        r"(?<=\d)\.(?=\d{3}\b)": "",
        rf"(?i), ?(?!(?:{keyword_pattern})\.)[a-z]{{1,2}}\. ?(?=\d)": ", N ",
        rf"(?i)(?<=\d), ?(?:{_single_typo_pattern('APTO')}) (?=\d)": ", APTO ",
    }
    for pattern, replacement in corrections.items():
        address = F.regexp_replace(address, pattern, replacement)
    segments = F.array_remove(
        F.transform(F.split(address, "[,;]"), lambda segment: F.upper(fold(segment))),
        "",
    )
    road_code_pattern = (
        r"(\A(?:RODOVIA|ROD|ESTRADA) (?!KM|NO|NR|D[AEO])[A-Z]{2}|\bBR) ?(\d{2,3})\b"
    )
    return empty_to_null(
        F.regexp_replace(F.array_join(segments, " , "), road_code_pattern, "$1-$2")
    )


def _single_typo_pattern(word: str) -> str:
    """Build a regex that matches `word` with one letter inserted, deleted or substituted."""
    splits = [(word[:index], word[index:]) for index in range(len(word) + 1)]
    return "|".join(
        f"{prefix}[a-z]{suffix}|{prefix}[a-z]?{suffix[1:]}" for prefix, suffix in splits
    )


def _lookup_canonical_word(word: Column, vocabulary: Sequence[Sequence[str]]) -> Column:
    entries = ",".join(
        f"{spelling}:{spellings[0]}"
        for spellings in vocabulary
        for spelling in spellings
    )
    return F.try_element_at(F.str_to_map(F.lit(entries)), word)


def _parse_street_type(word: Column) -> Column:
    def is_typo_of(name: str) -> Column:
        if len(name) < _MIN_TYPO_CORRECTION_LENGTH:
            return word.isin(
                [name[: index + 1] + name[index:] for index in range(len(name))]
            )
        return (F.levenshtein(word, F.lit(name), 1) == 1) & ~word.isin(
            *_TYPO_CORRECTION_EXCLUSIONS
        )

    corrections = (F.when(is_typo_of(name), name) for name, *_ in STREET_TYPES)
    return F.coalesce(_lookup_canonical_word(word, STREET_TYPES), *corrections)


def _split_street_address(normalized: Column, remainder: Column) -> Column:
    """Return an array of street name, house number and complement."""
    pattern = (
        F.when(normalized.rlike(_NO_NUMBER_MARKER_PATTERN), _STREET_ONLY_PATTERN)
        .when(remainder.rlike(_PREFIXED_NUMBER_PATTERN), _PREFIXED_NUMBER_PATTERN)
        .when(remainder.rlike(_NUMBER_AFTER_COMMA_PATTERN), _NUMBER_AFTER_COMMA_PATTERN)
        .when(remainder.rlike(_BARE_NUMBER_PATTERN), _BARE_NUMBER_PATTERN)
        .otherwise(_STREET_ONLY_PATTERN)
    )
    return F.split(
        F.regexp_replace(
            F.regexp_replace(remainder, pattern, F.lit("$1;$2;$3")), "[ ,|]+", " "
        ),
        ";",
    )


def _part_pattern(spellings: Sequence[str]) -> str:
    """Build a regex that matches any of `spellings` followed by a value such as `12`, `12B` or `C`."""
    return rf"\b({'|'.join(spellings)})(?: |(?=\d))0*(\d+[A-Z]?|[A-Z]\d*)\b"


def _extract_part_value(normalized: Column, spellings: Sequence[str]) -> Column:
    return empty_to_null(F.regexp_extract(normalized, _part_pattern(spellings), 2))


def _format_standard_address() -> Column:
    street = empty_to_null(F.concat_ws(" ", "street_type", "street_name"))
    number = F.coalesce("house_number", F.when(street.isNotNull(), "S/N"))
    plot_parts = (
        F.concat(F.lit(f"{spellings[0]} "), name)
        for name, spellings in PLOT_PARTS.items()
    )
    return empty_to_null(
        F.concat_ws(
            ", ",
            street,
            number,
            *plot_parts,
            F.concat("unit_type", F.lit(" "), "unit"),
            "complement",
        )
    )


def _address_status(normalized: Column) -> Column:
    has_street = F.col("street_name").isNotNull()
    has_lot = F.col("city_block").isNotNull() & F.col("lot").isNotNull()
    return (
        F.when(normalized.isNull(), "missing")
        .when(has_lot | (has_street & F.col("house_number").isNotNull()), "complete")
        .when(has_street, "street_only")
        .otherwise("unreadable")
    )
