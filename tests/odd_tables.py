"""Small source tables covering edge cases. All names, values and malformed response bodies are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")

COUNTRY_REGISTRY = [
    ("ALBRA", "AL", "Albora", "Republic of Albora", "Europe"),
    ("ALBRB", "AL", "albora", None, "Asia"),
    ("COTEV", "NA", "Côte Verte", None, "Africa"),
    ("NORDM", "NO", "North Dumar", "Dumar Union", "Oceania"),
    ("SUDUM", "SU", "Dumaria", None, "Americas"),
    ("NOREG", "NR", "Nowhere Land", None, None),
    ("TESSA", "TE", "Tessaly Islands", None, "Asia"),
    ("BLANK", "BL", " ", "", "Asia"),
    ("WORLD", "WO", "World", None, "Europe"),
]
OVERRIDES = [
    ("Old Albora", "ALBRA"),
    ("World", None),
    ("Offshore", "OFFSH"),
    ("  ", "SUDUM"),
    ("Unseen", "TESSA"),
]
AREAS = [
    *(
        "Albora",
        "Old Albora",
        "CÔTE VERTE ",
        "Côte Verte",
        "Dumar",
        "Dumaria",
        "Nowhere Land",
        "Tessaly Islands",
    ),
    *(
        "ss",
        "Offshore",
        "World",
        "Islands Tessaly",
        "Tessely Islands",
        "Atlantis",
        "",
        "  ",
        None,
    ),
]
ITEMS = [
    *(
        "Wheat Flour",
        "Flour  Wheat",
        "Buckwheat",
        "Bovine Meat",
        "Pig Meat",
        "Pigeon Peas",
        "Ovine meat",
    ),
    *(
        "Poultry Meat and Pork",
        "Whole Milk",
        'Tea, "green"',
        "Leaf Tea",
        "Tree Nuts",
        "米\U0001f35a",
        "",
        None,
    ),
]
FACTORS = [
    *(
        ("Beef (beef herd)", 54.2),
        ("Pig Meat", 8.2),
        ("Pig Meat", 99.0),
        ("Poultry Meat", NAN),
        ("Bovine Cuts", 43.1),
    ),
    *(
        ("Milk Whole ", 3.6),
        ("Whole Milk", 2.4),
        ("Wheat Flour", 1.1),
        ("Leaf Tea", None),
        ("Tree Nuts", -0.3),
    ),
    *((None, 2.4), (" ", 1.1), ("Goat Meat", 22.4)),
]
RULES = [
    *(
        (30, "pig", "Meat", "Pork"),
        (10, "bovine", "Meat", "Bovine"),
        (40, "meat", "Meat", "Other"),
    ),
    *(
        (50, "milk", "Dairy", "Other"),
        (60, "wheat", "Cereals", "Other"),
        (70, "pea", "Legumes", "Other"),
    ),
    *(
        (80, "tea", "Beverages", "Other"),
        (90, "tea", "Spices", "Other"),
        (5, ".*", "Wrong", "Pattern"),
    ),
]
FOODS = [
    ("Bœuf", "Meat", 150, 59.6),
    ("Riz", "Cereals", 180, 2.7),
    ("Pain", "Cereals", 80, 2.7),
    ("Algue", "Algae", 5, 0.1),
]
YEARS = [
    1960,
    1961,
    1990,
    2000,
    2009,
    2010,
    2013,
    2014,
    2015,
    2020,
    2022,
    2023,
    2024,
    None,
]
DATES = [
    "1960",
    "1999",
    "2001",
    "2002",
    "2005",
    "2006",
    "2023",
    "2024",
    "2019Q1",
    " 2001",
    None,
]
INDICATOR_CODES = [
    "NY.GDP.PCAP.CD",
    "SP.URB.TOTL.IN.ZS",
    "SP.POP.TOTL",
    "AG.LND.AGRI.ZS",
    "UNUSED",
]
MEAT_FILES = [
    'Entity,Code,Year,"Meat, beef",Pig,Poultry,Goat,Sheep\r\n"Albora, ""new""",ALBRA,2013.0,1.5,n/a,"12,5",7,\r\n',
    "YEAR,ISO3,COUNTRY,Game meat,Total per person\n2013,COTEV,Verte,1,30\n2013,COTEV,Verte,2,31\n2013.5,COTEV,V,3,4\n",
    'entityName,entityCode,year,Bovine offal,Beef,Pork\n"Two\nlines",NORDM,2014,1,2,..\nTotal,,2014,1,2,3\n',
    "Entity,Code,Year,Poultry,All meat\nShort,TESSA,2015\nTessaly,TESSA,2016,4,1e1",
    "Entity,Year,Beef,Pork\nNo code,2013,1,2\n",
    "Entity,Code,Year,Beef\n",
]
INVALID_RESPONSE_BODIES = [
    None,
    "",
    "<html>Busy</html>",
    '[{"message":"later"}]',
    '[{"page":0},null]',
    '{"page":1}',
]


def write(output_dir: Path, schema_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to ``output_dir`` as Parquet, using the schema of the same-named file in ``schema_dir``."""
    for name, rows in tables.items():
        schema = pq.read_schema(schema_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def build_tables() -> dict[str, list[dict]]:
    """Generate the rows of all twelve source tables, keyed by table name."""
    rng = random.Random(7)
    return {
        "country_registry": _rows_to_dicts(
            "iso3 iso2 short_name official_name region", COUNTRY_REGISTRY
        ),
        "area_overrides": _rows_to_dicts("area iso3", OVERRIDES),
        "category_rules": _rows_to_dicts(
            "rule_no keyword category sub_category", RULES
        ),
        "diet_foods": _rows_to_dicts("food category portion_g co2_per_kg", FOODS),
        "product_factors": _add_row_ids(
            "line_id", [_make_factor_row(rng, *factor) for factor in FACTORS]
        ),
        "balance_long": _make_long_balances(rng),
        "balance_history": _make_wide_balances(
            rng, AREAS[:6] + [None], range(1961, 2014)
        ),
        "balance_recent": _make_wide_balances(rng, AREAS[2:], range(2010, 2024)),
        "socio_series": _add_skewed_duplicates(
            rng, _add_row_ids("line_id", _make_time_series(rng, _make_indicator_values))
        ),
        "meat_supply": _add_skewed_duplicates(
            rng, _add_row_ids("line_id", _make_time_series(rng, _make_meat_values))
        ),
        "downloads": _add_skewed_duplicates(
            rng, _add_row_ids("download_id", _make_downloads(rng))
        ),
        "diet_menus": _add_skewed_duplicates(
            rng, _add_row_ids("menu_id", [_make_menu_row(rng) for _ in range(150)])
        ),
    }


def _rows_to_dicts(columns: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def _add_row_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{**row, id_column: row_id} for row_id, row in enumerate(rows, 1)]


def _add_skewed_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate 10% of the rows, repeat the first to fill about a third of the table, and randomize the order."""
    with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_measure(
    rng: random.Random, max_value: float, odd_share: float = 0.15
) -> float | None:
    return (
        rng.choice([None, NAN, 0.0, -1.5])
        if rng.random() < odd_share
        else round(rng.uniform(1, max_value), 1)
    )


def _make_factor_row(rng: random.Random, name: str | None, total: float | None) -> dict:
    columns = "packging farm land_use_per_1000kcal land_use_per_kilogram freshwater_withdrawals_per_kilogram".split()
    return {"food_product": name, "total_emissions": total} | {
        column: _random_measure(rng, 90) for column in columns
    }


def _make_long_balances(rng: random.Random) -> list[dict]:
    keys = list(product(AREAS, ITEMS, YEARS))
    rows = [
        {
            "area": area,
            "item": item,
            "item_code": rng.choice([1, 2, None]),
            "element": rng.choice(
                ["Food"] * 12 + ["Feed", "Feed", "food", "Food ", "Losses", None]
            ),
            "unit": rng.choice(["1000 t", " 1000,t ", "two\nlines", "a\\b", "", None]),
            "year": year,
            "value": _random_measure(rng, 900),
            "source": rng.choice(["archive", "revision"]),
            "released_at": datetime(
                2023 if "Dumar" in (area, item) or item == "Pig Meat" else 2016,
                1,
                2,
                3,
                4,
                5,
                6,
            ),
        }
        for area, item, year in rng.sample(keys + keys[::4], len(keys))
        if (area, year) != ("Tessaly Islands", 2023)
    ]
    hot_key_row = {
        **rows[0],
        "area": "Albora",
        "item": "Wheat Flour",
        "element": "Food",
        "year": 2020,
        "value": 5.0,
    }
    return _add_skewed_duplicates(rng, _add_row_ids("line_id", [hot_key_row, *rows]))


def _make_wide_balances(
    rng: random.Random, areas: list[str | None], years: range
) -> list[dict]:
    items = ["Wheat Flour", "Buckwheat", "Buckwheat", "Kale", None]
    elements = [(1, "Food"), (2, "Feed"), (None, None), (years[0], "Stocks")]
    rows = [
        {
            "area": area,
            "item": item,
            "element_code": code,
            "element": element,
            "unit": "kt",
        }
        | {f"y{year}": _random_measure(rng, 40, odd_share=0.3) for year in years}
        for area, item, (code, element) in product(areas, items, elements)
    ]
    return _add_row_ids(
        "line_id",
        [
            *rows,
            rows[0],
            {"area": areas[0]},
            {**rows[1], "y2011": 900.0, "y2012": 900.0},
        ],
    )


def _make_time_series(rng: random.Random, make_values) -> list[dict]:
    keys = list(
        product(
            ["ALBRA", "COTEV", "NORDM", "SUDUM", "NOREG", "TESSA", "TOTAL", None], YEARS
        )
    )
    sampled_keys = rng.sample(keys + keys[::5], len(keys))
    return [
        {"iso3": iso3, "year": year, **make_values(rng, iso3)}
        for iso3, year in sampled_keys
    ]


def _make_indicator_values(rng: random.Random, iso3: str | None) -> dict:
    return {
        "pib_per_capita": None if iso3 == "TOTAL" else _random_measure(rng, 50_000),
        "taux_urbanisation": rng.choice(
            [100.0, _random_measure(rng, 100), _random_measure(rng, 100)]
        ),
        "population": rng.choice(
            [2_000_000.5, _random_measure(rng, 9e7), _random_measure(rng, 9e7)]
        ),
        "surface_agricole": _random_measure(rng, 80, odd_share=0.1),
    }


def _make_meat_values(rng: random.Random, iso3: str | None) -> dict:
    kinds = rng.choice(
        [
            ("beef", "pork", "poultry", "sheep", "unsplit"),
            ("unsplit",),
            ("poultry", "unsplit"),
            (),
        ]
    )
    return {"entity": rng.choice([iso3, None])} | {
        f"{kind}_kg_per_cap": _random_measure(rng, 50) for kind in kinds
    }


def _make_downloads(rng: random.Random) -> list[dict]:
    def make_country() -> dict:
        iso3, _, name, _, _ = rng.choice(
            [
                *COUNTRY_REGISTRY,
                ("", "", "No code", "", ""),
                (None, "", "Null code", "", ""),
            ]
        )
        region = rng.choice(
            [{"value": "North "}, {"value": "Süd"}, {"value": "Aggregates"}, {}, None]
        )
        return {
            "id": iso3,
            "iso2Code": rng.choice([" AB ", None]),
            "name": name.upper(),
            "region": region,
        }

    def make_observation() -> dict:
        return {
            "indicator": {"id": rng.choice(INDICATOR_CODES)},
            "countryiso3code": rng.choice(
                ["ALBRA", "COTEV", "OFFSH", "TOTAL", "", None]
            ),
            "date": rng.choice(DATES),
            "value": rng.choice([None, rng.randrange(1000), rng.random()]),
        }

    bodies = [
        ("meat", body) for body in MEAT_FILES + MEAT_FILES[:2] + INVALID_RESPONSE_BODIES
    ]
    for kind, make_record, page_size in (
        ("countries", make_country, 8),
        ("indicator", make_observation, 90),
        ("Countries", make_country, 5),
    ):
        pages = [
            json.dumps(
                [{"page": page}, [make_record() for _ in range(page_size)] + [None]]
            )
            for page in range(7)
        ]
        bad_pages = [pages.pop()[:-1], pages.pop() + " trailing", '[{"page":1},[]]']
        bodies += [(kind, body) for body in pages + bad_pages + INVALID_RESPONSE_BODIES]
    return [
        {"kind": kind, "body": body, "fetched_at": datetime(2024, rng.randint(1, 3), 1)}
        for kind, body in bodies
    ]


def _make_menu_row(rng: random.Random) -> dict:
    frequencies = [
        "Jamais",
        "1×/mois",
        "1×/semaine",
        "2-3×/semaine",
        "1×/jour",
        "2×/jour",
        "souvent",
        None,
    ]
    entries = [
        {
            "food": rng.choice(["Bœuf", "Riz", "Pain", "riz", None]),
            "frequency": rng.choice(frequencies),
        }
        for _ in range(rng.randrange(7))
    ]
    return {
        "user_id": rng.randrange(30),
        "saved_at": datetime(2024, 12, 31, 23, 59, 59)
        - timedelta(days=rng.randrange(12)),
        "menu_kind": rng.choice(
            ["current", "reference", "current", "reference", "Current", None]
        ),
        "portion_size": rng.choice(["Petite", "Normale", "Grande", "grande", None]),
        "compare_scope": rng.choice(
            ["world", "region", "country", "country", "Region", None]
        ),
        "compare_name": rng.choice(
            [
                "Europe",
                "Asia",
                "Old Albora",
                "Dumaria",
                "Offshore",
                "ALBRA",
                "World",
                None,
            ]
        ),
        "foods": rng.choice([entries, entries, entries, [*entries, None], None]),
    }
