"""Generate small random tables with many ties, nulls, duplicates and malformed strings.

All data is synthetic, and the list files are intentionally corrupted.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import write_tables

STATES = ["RJ", "SP", "SE", "MG", "AC"]
TEXT_VALUES = {
    "uf": ["RJ"] * 8 + ["SP", "MG", "sp", "", None],
    "cidade": ["PORTO DE JURAMBÉ"] * 12
    + ["Porto de Jurambe\u0301", "SANTOS", "ÁGUAS", "Zé", "--", "", None],
    "bairro": ["CENTRO", "CENTRO", "SÃO JOÃO", "Jardim 😀", "\uffee", " ", "", None],
    "endereco": [
        "RUA A, N. 10",
        "rua á n 10",
        "RUA AB, N. 10",
        "RUA A, N. 1 0",
        "AV. B; APTO 201",
        "AVE B APTO 201",
        'RUA "C"\r\nFUNDOS',
        "X",
        "YZ",
        "?",
        "",
        None,
    ],
    "descricao": [
        "Casa – 64,3 m², 2 quartos",
        "CASA 1.234,5 M2, 123 quartos, 3 QUARTOS",
        "Chácara, 0 m²",
        " Loja\t30.5 m2\n",
        'Terreno \\ "só"; 250 m²\r',
        "nan",
        "",
        None,
    ],
    "link": [
        *(f"https://example.org/{number}" for number in range(25)),
        "None",
        "",
        None,
    ],
}
OFFER_VALUES = {
    "preco": [
        100_000.0,
        100_000.0,
        90_000.0,
        95_000.5,
        110_001.5,
        50_000.0,
        200_000.0,
        300_000.0,
        12_345_678.9,
        0.00025,
        0.0,
        -0.25,
        -5000.0,
        None,
        None,
    ],
    "valor_avaliacao": [200_000.0, 200_000.0, 150_000.0, 1234.5, 0.0, None],
    "desconto": [50.0, 50.0, 40.0, 30.0, 20.0, 2.5, 0.0, -0.4, 95.0, None],
    "modalidade": [
        "1º Leilão",
        "1º Leilão",
        "2º Leilão",
        "2º Leilão",
        "Licitação Aberta",
        "Venda Online",
        "Venda Direta",
        "Venda Direta",
        "VENDA DIRETA",
        "",
        None,
    ],
}
HEADER_LABELS = [
    "Cidade",
    "Bairro",
    "Endereço",
    "PRECO",
    '"Preço; em R$"',
    "Valor de avaliação",
    "Desconto",
    "Descrição",
    "Modalidade",
    "Link",
    "Link do imóvel",
    "Outro",
    "Outro",
    "",
    " ",
]
FIELD_VALUES = [
    "1",
    "2",
    "01",
    " 3 ",
    "4\t",
    '"5"',
    "SP",
    " RJ\xa0",
    "R$ 1.200,50",
    "1.234",
    "1,234.56",
    "1.234.567",
    ",5",
    "10-20",
    "40%",
    "-",
    "-3,",
    "Casa – “boa”",
    "",
    "",
    " ",
    "NA",
    " NA",
    '"N/A"',
    '""',
    '"a;b"',
    '"linha 1\r\n\r\nlinha 2"',
    '"diz ""oi"""',
    'meio " solto',
    ' "depois',
    "a\rb",
    "\x1c",
    "…",
]
MALFORMED_FIELDS = ['"fechou" e mais', '"a"\r', '"nunca fecha', '"a""']


def write_messy_tables(data_dir, seed):
    rng = random.Random(seed)
    asset_ids = [f"{i:03d}" for i in range(70)] + ["7", "07", " 7", "é"]
    # 02:30 on 10 March falls in New York's DST gap. Two run intervals are exactly 96 hours and 96 hours minus 1 second.
    reference_time = datetime(2024, 3, 10, 2, 30)
    run_times = [
        reference_time + timedelta(hours=hours)
        for hours in (-900, -400, -304, -300, -280, -180, -100, -1, 0)
    ]
    run_times.insert(6, run_times[5] + timedelta(hours=96, seconds=-1))
    snapshots = _snapshots(rng, asset_ids[4:], sorted(run_times))
    history_times = [
        reference_time - timedelta(days=days, hours=days % 2)
        for days in range(0, 330, 3)
    ] + run_times[:4]
    history_times.append(reference_time + timedelta(days=1))
    return write_tables(
        data_dir,
        raw_files=_generate_fetches(rng),
        scrape_runs=[
            {
                "run_id": run_id,
                "started_utc": datetime(2024, 3, day, hour, 59, 59, 900_000),
                "started_by": "manual",
            }
            for run_id, day, hour in [
                (1, 11, 11),
                (3, 12, 2),
                (2, 12, 11),
                (4, 13, 11),
                (6, 14, 11),
            ]
        ],
        state_sources=[
            {"uf": uf, "source_rank": rank} for rank, uf in enumerate(STATES, 1)
        ],
        listing_snapshots=_with_duplicates(rng, snapshots),
        legacy_snapshots=_with_duplicates(
            rng, _generate_legacy_rows(rng, asset_ids[:12])
        ),
        price_history=_generate_history(
            rng, [*asset_ids[:-8], "1", "2"], history_times
        ),
        asset_meta=_generate_assets(
            rng, [*asset_ids[2:-6], "2", "3"], reference_time.date()
        ),
        asset_lookups=_with_duplicates(
            rng, _generate_lookups(rng, asset_ids, history_times)
        ),
        geocode_cache=_generate_geocodes(rng, snapshots),
        saved_filters=[
            _generate_saved_filter(rng, filter_id) for filter_id in range(60)
        ],
    )


def _random_fields(rng, choices):
    return {name: rng.choice(values) for name, values in choices.items()}


def _mutate_fields(rng, fields, choices, probability):
    return {
        name: rng.choice(choices[name]) if rng.random() < probability else fields[name]
        for name in choices
    }


def _make_observation(asset_id, observed_at, fields):
    return {
        "numero_imovel": asset_id,
        "observed_at": observed_at,
        "observed_date": observed_at.date(),
        **fields,
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[-1:] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _snapshots(rng, asset_ids, timestamps):
    failed_states = {
        observed_at: rng.sample(["SP", "MG", "sp", None], 2)
        for observed_at in timestamps
    }
    rows = []
    for asset_id in asset_ids:
        fields = _random_fields(rng, TEXT_VALUES | OFFER_VALUES)
        for observed_at in timestamps:
            fields = _mutate_fields(rng, fields, TEXT_VALUES | OFFER_VALUES, 0.15)
            if rng.random() < 0.8 and fields["uf"] not in failed_states[observed_at]:
                rows.append(_make_observation(asset_id, observed_at, fields))
    return rows


def _generate_history(rng, asset_ids, timestamps):
    rows = []
    for index, asset_id in enumerate(asset_ids):
        fields = (
            _random_fields(rng, OFFER_VALUES)
            if index % 10
            else dict.fromkeys(OFFER_VALUES)
        )
        for observed_at in sorted(
            set(
                rng.sample(
                    timestamps,
                    len(timestamps) if index in (5, 6) else rng.randint(1, 12),
                )
            )
        ):
            rows.append(_make_observation(asset_id, observed_at, fields))
            fields = _mutate_fields(rng, fields, OFFER_VALUES, 0.5)
    return rows


def _generate_assets(rng, asset_ids, end_date):
    rows = []
    for asset_id in asset_ids:
        random_date = end_date - timedelta(days=rng.randrange(300))
        last_seen = rng.choice(
            [end_date, end_date + timedelta(days=2), date(2024, 1, 31), random_date]
        )
        first_seen = last_seen - timedelta(days=rng.choice([-3, 0, 1, 30, 30, 61, 200]))
        rows.append(
            {
                "numero_imovel": asset_id,
                "first_seen": first_seen,
                "last_seen": last_seen,
                **_random_fields(rng, TEXT_VALUES),
            }
        )
    return rows


def _generate_legacy_rows(rng, asset_ids):
    raw_timestamps = [
        "2022-12-30T08:13:08+00:00",
        "2022-12-30T08:13:08-03:00",
        "2022-12-30T23:59:59.999Z",
        "2023-03-12T02:30:00",
        "2022-02-30T08:00:00",
        "2022-12-30T24:00:00",
        "2022-12-30 08:13:08",
        "ontem",
        "",
    ]
    state_values = {"uf": [" SP\t", "\xa0RJ", "nan", None]}
    return [
        {
            "numero_imovel": asset_id,
            "observed_at": observed_at,
            "observed_date": "?",
            **_random_fields(rng, TEXT_VALUES | OFFER_VALUES | state_values),
        }
        for asset_id in asset_ids
        for observed_at in rng.sample(raw_timestamps, 5)
    ]


def _generate_lookups(rng, asset_ids, timestamps):
    skewed_ids = [*asset_ids, *[asset_ids[5]] * 40, *[None] * 15, "unknown"]
    return [
        {
            "lookup_id": lookup_id,
            "numero_imovel": rng.choice(skewed_ids),
            "picked_at": rng.choice(timestamps)
            + timedelta(microseconds=rng.choice([-1, 0, 0, 1])),
        }
        for lookup_id in range(150)
    ]


def _generate_geocodes(rng, snapshots):
    rows_with_address = [
        row
        for row in snapshots
        if None not in (row["uf"], row["cidade"], row["endereco"])
    ]
    centres = [(-22.9, -43.2), (-22.9, -43.2), (0.0, 179.999)]
    coordinates = [
        (lat + rng.uniform(-0.01, 0.01), lon + rng.uniform(-0.01, 0.01))
        for lat, lon in centres * 6
    ]
    coordinates = [(lat, (lon + 180) % 360 - 180) for lat, lon in coordinates] + [
        (None, None),
        (1.0, None),
    ] * 3
    return [
        {
            **{name: row[name] for name in ("uf", "cidade", "endereco")},
            **dict(zip(("lat", "lon"), rng.choice(coordinates))),
            "entry_id": entry_id,
            "geocoded_at": datetime(2024, 3, rng.randint(1, 2)),
        }
        for entry_id, row in enumerate(rng.choices(rows_with_address, k=120))
    ]


def _generate_saved_filter(rng, filter_id):
    def random_selection(values):
        return rng.choice(
            [None, [], [], rng.choices(values, k=3), rng.choices(values, k=1)]
        )

    return {
        "filter_id": filter_id,
        "ufs": random_selection(TEXT_VALUES["uf"]),
        "cidades": random_selection(TEXT_VALUES["cidade"]),
        "modalidades": random_selection(OFFER_VALUES["modalidade"]),
        "preco_min": rng.choice([None, None, -10_000.0, 90_000.0]),
        "preco_max": rng.choice([None, None, 50_000.0, 100_000.0]),
        "desconto_min": rng.choice([None, 0, -5, 30]),
        "busca": rng.choice(
            [
                None,
                None,
                None,
                "",
                "\t ",
                " CENTRO ",
                "^ ",
                "são|av.",
                r"\D\D",
                "(",
                "qd [",
            ]
        ),
    }


def _generate_fetches(rng):
    rows = []
    for file_id in rng.sample(range(1000), 150):
        run_id = rng.randint(1, 5)
        payload = (
            rng.choice(rows)["payload"]
            if rows and rng.random() < 0.15
            else _generate_list_file(rng)
        )
        rows.append(
            {
                "file_id": file_id,
                "run_id": run_id,
                "source_uf": rng.choice([*STATES[:4], "RJ", "x_y/ é"]),
                "file_path": f"landed/{file_id}.csv",
                "http_status": (
                    503 if run_id == 4 else rng.choice([200] * 12 + [404, None])
                ),
                "payload": payload,
            }
        )
    return rows


def _generate_list_file(rng):
    if rng.random() < 0.1:
        return rng.choice(
            [
                None,
                b"x" * 200,
                b" \r\n" * 80,
                b"\n" * 200 + b"Numero do imovel\n9\n",
                b"<html>" * 40,
            ]
        )
    labels = rng.sample(HEADER_LABELS, rng.randint(1, 9)) + rng.choice(
        [[" N° do imóvel"], ['"NUMERO DO IMOVEL"']] * 4 + [[]]
    )
    labels += rng.choice([["UF"], [" uf "], ["UF"], []])
    rng.shuffle(labels)
    has_blank_state = rng.random() < 0.3
    preamble = rng.choice(
        [
            [],
            [],
            ["Lista de Imóveis;;", ""],
            ['"Aviso', " "],
            ["título"] * 14,
            ["título"] * 15,
        ]
    )
    lines = [*preamble, ";".join(labels)]
    for _ in range(rng.randint(8, 20)):
        fields = [
            rng.choice(
                ["", "NA"]
                if has_blank_state and "uf" in label.lower()
                else FIELD_VALUES
            )
            for label in labels
        ]
        if rng.random() < 0.08:
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
        lines.append(
            rng.choice(
                [";".join(fields)] * 8
                + [";".join(fields[:-1]), ";".join([*fields, ""]), "", " \xa0"]
            )
        )
    text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    payload = text.encode(rng.choice(["cp1252"] * 4 + ["utf-8", "utf-8-sig"]))
    return payload[: rng.choice([None, None, -1, -7])] + rng.choice(
        [b""] * 7 + [b"\x81"]
    )
