"""Test coverage, link and measure reports on synthetic tables small enough to verify by hand."""

import pytest

from gearlake.analytics import coverage
from gearlake.quality import links, measures
from tests.awkward import at, write_tables
from tests.support import assert_rows_equal

LOADED = at(5, 20)
PULLS = [at(6, 3), at(6, 10), at(6, 17)]

# Maker, seller code and category. "0-S1" matches "s1" once normalized; "--" cannot be normalized.
PRODUCTS = [
    *[("Alfa", "s1", "Molas")] * 2,
    ("Beta", "s2", "Molas"),
    ("Alfa", "s3", None),
    (None, "s4", "Filtros"),
    *[("Beta", seller, "Filtros") for seller in ("s5", "0-S1", "--")],
    ("Alfa", None, "Molas"),
]

# A, B, C and Z are linked to products. "s2" maps to D only after normalization.
ALIASES = [("A", "s1"), ("A", "s1"), ("B", "s1"), ("B", "s2"), ("C", "s3"), ("C", "s3")]
ALIASES += [("Z", "s4"), (None, "s5"), ("0d", "S-2"), ("D", "gone"), ("E", None)]

FITMENTS = [
    *[("A", "Alfa", "Fiat", "Uno", 2001)] * 2,
    ("A", "Alfa", "VW", "Gol", 2001),
    ("B", "Gama", "Fiat", None, 2001),
    ("B", "Beta", "Fiat", "Uno", None),
    ("C", None, None, "Zafira", 1990),
    ("C", None, "VW", "Gol", 2002),
    ("D", "Alfa", "Audi", "A3", 2010),
    ("E", "Alfa", None, None, None),
    (None, "Alfa", "Kia", "Soul", 2015),
]

# The (code, make) pairs in each pull. The last pull has only a null make.
LISTINGS = [
    [("A", "Fiat"), ("A", "Fiat"), ("B", "Fiat"), ("D", "Audi")],
    [("A", "Fiat"), ("C", "VW")],
    [("A", None)],
]

EXPECTED_CATALOG_RESULTS = {
    coverage.coverage_rollup: [
        ("all", None, None, None, 3, 3),
        ("marca", "Fiat", None, None, 2, 2),
        ("modelo", "Fiat", "Uno", None, 2, 2),
        ("ano", "Fiat", "Uno", 2001, 1, 1),
        ("ano", "Fiat", "Uno", None, 1, 2),
        ("modelo", "Fiat", None, None, 1, 2),
        ("ano", "Fiat", None, 2001, 1, 2),
        ("marca", "VW", None, None, 2, 2),
        ("modelo", "VW", "Gol", None, 2, 2),
        ("ano", "VW", "Gol", 2001, 1, 1),
        ("ano", "VW", "Gol", 2002, 1, 1),
    ],
    coverage.coverage_gaps: [
        *[("Fiat", "Uno", "Filtros", 1), ("VW", "Gol", "Filtros", 1)],
        *[("Audi", "A3", "Filtros", 0), ("Audi", "A3", "Molas", 0)],
        *[("Kia", "Soul", "Filtros", 0), ("Kia", "Soul", "Molas", 0)],
    ],
    coverage.top_vehicles_per_category: [
        ("Molas", 1, "Fiat", "Uno", 2),
        ("Molas", 2, "VW", "Gol", 1),
        (None, 1, "VW", "Gol", 1),
    ],
    coverage.maker_coverage_by_category: [
        ("Molas", "Alfa", 2, 1, 1.0),
        ("Molas", "Beta", 1, 0, 0.5),
        (None, "Alfa", 1, 1, 1.0),
    ],
    coverage.coverage_trend_by_pull: [
        *zip(PULLS, ["Fiat"] * 3, [2, 1, 0], [None, -1, -1]),
        *zip(PULLS, ["VW"] * 3, [0, 1, 0], [None, 1, -1]),
        *zip(PULLS, ["Audi"] * 3, [0, 0, 0], [None, 0, 0]),
    ],
    links.alias_conflicts: [
        ("s1", "ambiguous", 3, ["A", "B"]),
        ("s3", "repeated", 2, ["C"]),
    ],
    links.unlinked_products: [
        ("Mola", None, "s4", None, "Filtros", "no_vehicle"),
        ("Mola", "Beta", "s5", None, "Filtros", "no_code"),
        ("Mola", "Beta", "0-S1", None, "Filtros", "no_alias"),
        ("Mola", "Beta", "--", None, "Filtros", "no_alias"),
        ("Mola", "Alfa", None, None, "Molas", "no_codigo"),
    ],
    links.unsold_codes: [("D", True, 1, LOADED), ("E", False, 0, LOADED)],
    links.maker_mismatches: [("s1", "Alfa", "B", "Beta")],
    links.gold_fanout_by_code: [
        *[("A", 2, 3, 6), ("B", 2, 2, 4), ("C", 2, 2, 4)],
        *[("Z", 1, 0, 1), (None, 4, 0, 4)],
    ],
    links.normalized_code_links: [
        *[
            ("s1", 2, 2, 2, 2),
            ("s2", 1, 1, 2, 2),
            ("s3", 1, 1, 1, 1),
            ("s4", 1, 0, 1, 0),
        ],
        *[("s5", 0, 0, 0, 0), ("0-S1", 0, 0, 2, 2), ("--", 0, 0, 0, 0)],
    ],
}

# The lower median is 16, so 2 and 128 are the inclusive bounds of the accepted range.
# Product "h" also has a later, parseable height.
HEIGHTS = dict(
    zip("abcdefgh", ["0", "1,5", "2", "16", " 20,0 ", "128", "128.5", "3 cm"])
)

# Seller code, category, label and value.
CELLS = [
    ("a", "Molas", "Altura (cm)", None),
    *[(seller, "Molas", "ALTURA cm", height) for seller, height in HEIGHTS.items()],
    ("h", "Molas", "Altura (cm)", "900"),
    *[
        ("x", None, "Peso Bruto (Kg)", "1"),
        ("x", None, "Peso Líquido (Kg)", "2,00E+00"),
    ],
    *[("y", None, "Peso Bruto (Kg)", "-1"), ("y", None, "peso liquido kg", "3")],
]


def make_product_row(seller, category="Molas"):
    return "Mola", None, seller, None, category


EXPECTED_MEASURE_RESULTS = {
    measures.measure_outliers: [
        (*make_product_row("a"), "altura_cm", 0.0, 16.0, "not_positive"),
        (*make_product_row("b"), "altura_cm", 1.5, 16.0, "too_low"),
        (*make_product_row("g"), "altura_cm", 128.5, 16.0, "too_high"),
        (*make_product_row("x", None), "peso_liquido_kg", 2.0, 2.0, "above_gross"),
        (*make_product_row("y", None), "peso_bruto_kg", -1.0, 1.0, "not_positive"),
    ],
    measures.measure_null_fill: [
        *[
            (*make_product_row(seller), height, None, None, None, None, [])
            for seller, height in zip(
                "abcdefg", [0.0, 1.5, 2.0, 16.0, 20.0, 128.0, 128.5]
            )
        ],
        (*make_product_row("h"), 16.0, None, None, None, None, ["altura_cm"]),
        (*make_product_row("x", None), None, None, None, 1.0, 2.0, []),
        (*make_product_row("y", None), None, None, None, -1.0, 3.0, []),
    ],
    measures.category_measure_stats: [
        ("Molas", "altura_cm", 7, 0.0, 128.5, 296 / 7, 16.0),
        (None, "peso_bruto_kg", 2, -1.0, 1.0, 0.0, 0.0),
        (None, "peso_liquido_kg", 2, 2.0, 3.0, 2.5, 2.5),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_CATALOG_RESULTS)
def test_coverage_and_links(spark, tmp_path, job):
    tables = {
        "product_attributes": [
            (i, "Mola", maker, seller, None, category, None, None, LOADED)
            for i, (maker, seller, category) in enumerate(PRODUCTS)
        ],
        "code_aliases": [(*alias, LOADED) for alias in ALIASES],
        "vehicle_store": [(*fitment, "GL", LOADED) for fitment in FITMENTS],
        "vehicle_feed": [
            (code, None, make, None, None, None, pull_time, pull_time)
            for pull_time, records in zip(PULLS, LISTINGS)
            for code, make in records
        ],
    }
    assert_rows_equal(
        job(spark, write_tables(tmp_path, tables)), EXPECTED_CATALOG_RESULTS[job]
    )


@pytest.mark.parametrize("job", EXPECTED_MEASURE_RESULTS)
def test_measures(spark, tmp_path, job):
    rows = [
        (i, *make_product_row(seller, category), label, value, LOADED)
        for i, (seller, category, label, value) in enumerate(CELLS)
    ]
    data_dir = write_tables(tmp_path, {"product_attributes": rows})
    assert_rows_equal(job(spark, data_dir), EXPECTED_MEASURE_RESULTS[job])
