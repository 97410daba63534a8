import random
import struct
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lotledger.functions import descriptions, display, numbers, text, times
from lotledger.schema import DOUBLE, TEXT, TIMESTAMP, build_schema
from tests.support import make_dataframe


def evaluate(spark, column_fn, data_type, values):
    df = make_dataframe(
        spark, build_schema(value=data_type), ({"value": value} for value in values)
    )
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (
            numbers.parse_number,
            TEXT,
            {
                "R$ 123.456,78": 123456.78,
                "1234.50": 1234.5,
                "1.234": 1.234,
                "1,234.56": 1.23456,
                "-10,00": -10.0,
                "(1.000,00)": 1000.0,
                "1e3": 13.0,
                "42,5%": 42.5,
                ",5": 0.5,
                **dict.fromkeys(
                    [
                        "1.234.567",
                        "1,2,3",
                        "10-20",
                        "-",
                        ".",
                        "a combinar",
                        "9" * 400,
                        "",
                        None,
                    ]
                ),
            },
        ),
        (
            text.strip,
            TEXT,
            {"\t a b\xa0\r": "a b", "\x1f\u3000": "", "\u200ba": "\u200ba", None: None},
        ),
        (
            text.fold,
            TEXT,
            {
                " São  JOÃO-d'Oeste ": "sao joao d oeste",
                "Jose\u0301 1º": "jose 1",
                "ßø": "",
                None: None,
            },
        ),
        (
            display.money_text,
            DOUBLE,
            {
                1234.5: "R$ 1,234",
                1235.5: "R$ 1,236",
                1234567.89: "R$ 1,234,568",
                -0.25: "R$ -0",
                None: None,
            },
        ),
        (
            display.percent_text,
            DOUBLE,
            {2.5: "2%", 1234.0: "1234%", -26.5: "-26%", None: None},
        ),
        (
            display.time_text,
            TIMESTAMP,
            {datetime(2024, 3, 10, 2, 30, 59): "10/03/2024 02:30", None: None},
        ),
        (
            times.observation_time,
            TIMESTAMP,
            {
                datetime(2024, 1, 2, 2, 59, 59, 900_000): datetime(
                    2024, 1, 1, 23, 59, 59
                ),
                datetime(2024, 3, 10, 5, 30): datetime(2024, 3, 10, 2, 30),
            },
        ),
        (
            times.parse_wall_clock,
            TEXT,
            {
                "2024-01-02T08:00:00+05:00": datetime(2024, 1, 2, 8),
                **dict.fromkeys(
                    [
                        "2023-02-29T08:00:00",
                        "2024-01-02T08:00:60",
                        " 2024-01-02T08:00:00",
                        "2024-01-02",
                    ]
                ),
            },
        ),
        (
            descriptions.property_kind,
            TEXT,
            {"CHÁCARA, 5 m²": "chácara", " Casa": None, None: None},
        ),
        (
            descriptions.area_m2,
            TEXT,
            {"3 vagas, 64,3 M², 9 m2": 64.3, "54.5 m2": 54.5, "54m²": None},
        ),
        (descriptions.bedrooms, TEXT, {"123 quartos ou 02 Quartos": 2, "1 vaga": None}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_column_functions_return_expected_values(spark, function, kind, cases):
    assert evaluate(spark, function, kind, cases) == list(cases.values())


def test_fold_matches_unicode_decomposition(spark):
    letters = [
        chr(code_point)
        for code_point in range(0x20, 0x2200)
        if unicodedata.category(chr(code_point)).startswith("L")
    ]
    base_letters = (unicodedata.normalize("NFD", char.lower())[0] for char in letters)
    assert evaluate(spark, text.fold, TEXT, letters) == [
        base if "a" <= base <= "z" else "" for base in base_letters
    ]


def test_plain_decimal_round_trips_finite_doubles(spark):
    rng = random.Random(0)
    random_doubles = (struct.unpack("d", rng.randbytes(8))[0] for _ in range(500))
    values = [
        0.0,
        1e7,
        12345678.9,
        1e-4,
        -2.5e-5,
        5e-324,
        1e308,
        *(value for value in random_doubles if value - value == 0),
    ]
    formatted_values = evaluate(spark, numbers.plain_decimal, DOUBLE, values)
    assert formatted_values[:5] == [
        "0.0",
        "10000000.0",
        "12345678.9",
        "0.0001",
        "-0.000025",
    ]
    assert [float(formatted) for formatted in formatted_values] == values
    assert not any("E" in formatted for formatted in formatted_values)
