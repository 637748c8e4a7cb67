"""Generators for small input tables that cover the edge cases their schemas allow.

All data is synthetic, including the deliberately malformed lines.
"""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pricepanel.schema import INPUT_TABLES
from tests.builders import QUOTE_HEADER, ZONE_HEADER, period_fields

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# 2021/2 is missing, and 2023/1 has no valid quotation.
PERIODS = [
    20181,
    20182,
    20191,
    20192,
    20201,
    20202,
    20211,
    20221,
    20222,
    20231,
    20232,
    20241,
]
TOWNS = ["ALTO", "Alto", "ALTO\xa0", " ALTO", "CITTÀ", "città", "D'ORO", "", None]
ZONE_CODES = ["B1", "b1", "B10", "B2", "C1\t", "", None]
ZONE_IDS = ["Z1", "Z1", "Z1", "Z2", "Z3", "z3", "Z10", "É", "", None]
TYPE_CODES = ["7", "07", "31", "NA", None]
TYPE_NAMES = ["Flats", "FLATS", "Attività ", "31", "", None]
CONDITIONS = ["OTTIMO", "NORMALE", "NORMALE", "SCADENTE", "normale", "NA", None]
ZONE_NAMES = ["'CENTRE'", "'CENTRE '", "''", "' 'OLD' '", "É" * 3000, "", None]
PRICE_STRINGS = [
    "1.650,5",
    "12.5",
    " 700\xa0",
    '"900"',
    "1e3",
    ",5",
    "5,",
    "+80",
    "-3",
    "0",
    "",
]
INVALID_PRICE_STRINGS = [
    "n.d.",
    "nan",
    "inf",
    "12d",
    "1 200",
    "1,2,3",
    "1e999",
    ".",
    "0x10",
    "1_0",
]
MALFORMED_LINES = [
    "",
    ";;;",
    " ;\t;\xa0",
    '"";" "',
    '"',
    '";',
    '""""',
    '"a;b"c;d"e',
    "x" + ";y" * 30,
]
QUOTE_HEADERS = [
    QUOTE_HEADER,
    " Stato ;;LinkZona;Nota;Cod_Tip;Compr_max;Compr_min;Compr_min;nota;Prov;Zona",
    '"LinkZona";a.b `c`;Compr_min;Compr_max;period;fields;"x;y"',
    ";; ;",
]


def write_table(data_dir, name, rows):
    """Write a list of dicts to Parquet using the named input table's schema."""
    columns = [column.split() for column in INPUT_TABLES[name].split(",")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    pq.write_table(
        pa.Table.from_pylist(rows, schema), Path(data_dir, f"{name}.parquet")
    )


def write_empty_tables(data_dir, models_dir):
    """Write empty input tables, except for ``model_nodes``, which is copied from ``models_dir``."""
    for name in set(INPUT_TABLES) - {"model_nodes"}:
        write_table(data_dir, name, [])
    shutil.copyfile(
        Path(models_dir, "model_nodes.parquet"), Path(data_dir, "model_nodes.parquet")
    )
    return str(data_dir)


def write_edge_case_tables(data_dir, models_dir, seed=7):
    """Write low-cardinality random tables with many nulls, duplicates and near-identical keys."""
    rng = random.Random(seed)
    write_empty_tables(data_dir, models_dir)
    write_table(data_dir, "quotations", _random_quotations(rng))
    write_table(data_dir, "zone_snapshots", _random_snapshots(rng))
    write_table(data_dir, "valuation_requests", _random_requests(rng))
    write_table(data_dir, "app_selections", _random_selections(rng))
    files, lines = _random_releases(rng)
    write_table(data_dir, "release_files", files)
    write_table(data_dir, "release_lines", lines)
    files, lines = _random_updates(rng)
    write_table(data_dir, "update_files", files)
    write_table(data_dir, "update_lines", lines)
    return str(data_dir)


def _random_location(rng):
    return dict(
        province=rng.choice(["QA", "QA", "HB", "NA", "", None]),
        town_code=rng.choice(["M1", "M2", "", None]),
        town=rng.choice(TOWNS),
        band=rng.choice(["B", "B", "C", "NA", None]),
        zone_code=rng.choice(ZONE_CODES),
        zone_id=rng.choice(ZONE_IDS),
    )


def _random_quotations(rng):
    rows = []
    for src_row in rng.sample(range(-(2**61), 2**61), 1200):
        period = rng.choice(PERIODS)
        low = float(rng.randrange(300, 3000, 50))
        ranges = [
            (None, low),
            (low, None),
            (0.0, low),
            (-low, low),
            (low, low / 2),
            (low, -low),
        ]
        if period != 20231:
            ranges += [(low, low), (low, low + 1), *[(low, low * 1.25)] * 12]
        sale_min, sale_max = rng.choice(ranges)
        row = dict(
            **period_fields(period),
            **_random_location(rng),
            type_code=rng.choice(TYPE_CODES),
            type_name=rng.choice(TYPE_NAMES),
            cond=rng.choice(CONDITIONS),
            sale_min=sale_min,
            sale_max=sale_max,
        )
        is_duplicate = rows and rng.random() < 0.1
        rows.append({**(rng.choice(rows) if is_duplicate else row), "src_row": src_row})
    return rows


def _random_snapshots(rng):
    def make_snapshot(period, **overrides):
        return {
            **period_fields(period),
            **_random_location(rng),
            "zone_name": rng.choice(ZONE_NAMES),
            **overrides,
        }

    rows = [make_snapshot(rng.choice([*PERIODS, 20212])) for _ in range(150)]
    unchanged_zone = make_snapshot(20181, zone_id="STEADY", band=None)
    return (
        rows
        + rows[:20]
        + [{**unchanged_zone, **period_fields(period)} for period in PERIODS]
    )


def _random_timestamp(rng):
    timestamp = datetime(2026, 3, 28) + timedelta(minutes=30 * rng.randrange(150))
    return rng.choice([timestamp, timestamp, timestamp, None])


def _random_requests(rng):
    rows = [
        dict(
            request_id=request_id,
            portfolio_id=rng.choice([1, 1, 2, -3, request_id, None]),
            requested_at=_random_timestamp(rng),
            town=rng.choice([*TOWNS, "nowhere"]),
            zone_code=rng.choice(ZONE_CODES),
            type_query=rng.choice([*TYPE_CODES, *TYPE_NAMES, "castle"]),
            cond=rng.choice([*CONDITIONS, "", "ruined"]),
            area=rng.choice([80.0, 12.5, 0.0, -5.0, None]),
        )
        for request_id in range(-5, 600)
    ]
    return rows + rng.choices(rows, k=60)


def _random_selections(rng):
    return [
        dict(
            selection_id=selection_id,
            selected_at=_random_timestamp(rng),
            town=rng.choice(TOWNS),
            zone_code=rng.choice(ZONE_CODES),
            type_name=rng.choice(TYPE_NAMES),
            cond=rng.choice(CONDITIONS),
            area=rng.choice([80.0, 0.0, -5.0, None]),
        )
        for selection_id in range(1000)
    ]


def _random_line(rng, header):
    if rng.random() < 0.2:
        return rng.choice([*MALFORMED_LINES, header])
    values_by_column = {
        "LinkZona": ["Z1", " Z1", '"Z2"', "Z3\x85", ""],
        "Cod_Tip": ["7", "07", ""],
        "Stato": ["NORMALE", "OTTIMO", "NA", ""],
        "Compr_min": PRICE_STRINGS * 2 + INVALID_PRICE_STRINGS,
        "Compr_max": ["2.000", "2500,25"] * 8 + INVALID_PRICE_STRINGS,
    }
    default_values = [
        "QA",
        "NA",
        "CITTÀ",
        '"a;""b"""',
        ' "c" ',
        "'D'ORO '",
        "ÿ" * 5000,
        "\t",
        "",
    ]
    fields = [
        rng.choice(values_by_column.get(name.strip(' "'), default_values))
        for name in header.split(";")
    ]
    return ";".join(fields[: rng.choice([None, None, None, 3])])


def _random_releases(rng):
    def make_quote_files(*labels):
        return [("_VALORI.csv", f"Listino; Semestre {label} n° 1") for label in labels]

    zone_file = ("_ZONE.csv", "Semestre 2024/1 (segue Semestre 2023/2)")
    deliveries = {
        10: [
            *make_quote_files("2023/1", "2023/2", "2024/1"),
            zone_file,
            zone_file,
            ("_VALORI.csv.bak", ""),
        ],
        9: [*make_quote_files("2024/1", "2023/2"), ("_ZONE.csv", "Semestre 2030/12")],
        -1: make_quote_files("2019/2", "2021/2", "2021/2"),
        2: [
            *make_quote_files("2020/1", "2020/1", "2020/2", "2020/2"),
            ("_valori.csv", "Semestre 2020/1"),
        ],
        3: [
            *make_quote_files("2020/3 Semestre 2020/1", "2020/1"),
            ("_VALORI.csv", "semestre 2020/2"),
        ],
        4: [zone_file],
        5: [*make_quote_files("2020/1"), ("_ZONE.csv", "")],
        6: [(".txt", "")],
    }
    files, bodies = [], []
    for delivery_id, file_specs in deliveries.items():
        for suffix, banner in file_specs:
            header = ZONE_HEADER if "ZONE" in suffix else QUOTE_HEADERS[len(files) % 4]
            body = [
                _random_line(rng, header) for _ in range(rng.choice([0, 40, 40, 40]))
            ]
            if delivery_id == 2 and banner == files[-1]["banner_line"]:
                header = files[-1]["header_line"]
                body = bodies[-1] if "2020/1" in banner else bodies[-1][::-1]
            stem = rng.choice(["", ".", "../up", "a b", "[x]*{y}", "è:%20"]) + str(
                len(files)
            )
            file = dict(
                file_id=len(files) * 7 - 20, delivery_id=delivery_id, banner_line=banner
            )
            files.append({**file, "file_name": stem + suffix, "header_line": header})
            bodies.append(body)
    lines = [
        dict(
            line_id=line_index * 1000 + file_index - 5000,
            file_id=file["file_id"],
            line_text=text,
        )
        for file_index, (file, body) in enumerate(zip(files, bodies))
        for line_index, text in enumerate(body)
    ]
    rng.shuffle(lines)
    return files, lines


def _random_updates(rng):
    """Generate the files and lines of each territory's updates, in order.

    A file spec is a file type letter followed by the banner period, with "!" for an empty file.
    """
    updates = {
        10: [
            "Q2024/2",
            "Q2025/2",
            "Q2025/1 Z2024/1",
            "Q2023/2! Q2022/2",
            "Q2024/2 Z?",
            "Q2024/2",
        ],
        9: ["Z2030/1!", "Q2024/1 Q2024/1", "X2024/2", "Q2024/1! X?"],
        -1: ["Z2020/1", "Q2020/1", "Q?", "Q2020/2 Z2020/2 Z2020/2"],
        77: ["Q2031/1"],
    }
    suffixes = {"Q": "_VALORI.csv", "Z": "_ZONE.csv", "X": ".txt"}
    files = []
    lines = []
    for delivery_id, delivery_updates in updates.items():
        for update_index, update in enumerate(delivery_updates):
            for spec in update.split():
                header = (
                    ZONE_HEADER if spec[0] == "Z" else QUOTE_HEADERS[len(files) % 3]
                )
                file = dict(
                    file_id=9 - len(files), delivery_id=delivery_id, header_line=header
                )
                file.update(
                    update_no=update_index**2 - 3, banner_line=f"Semestre {spec[1:]}"
                )
                files.append({**file, "file_name": f"{len(files)}{suffixes[spec[0]]}"})
                for _ in range(0 if "!" in spec else rng.randint(10, 30)):
                    text = _random_line(rng, header)
                    lines.append(
                        dict(
                            line_id=len(lines), file_id=file["file_id"], line_text=text
                        )
                    )
    return files, lines
