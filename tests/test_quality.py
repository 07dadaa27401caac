"""Test data quality checks and repairs against hand-computed results."""

from gearlake.analytics.engines import ENGINE_FIELDS, with_engine_columns
from gearlake.quality import claims, measures
from gearlake.quality.cleaning import clean_catalog
from gearlake.quality.units import suggest_unit_repairs
from gearlake.sources.layers import load
from gearlake.sources.tables import SCHEMAS
from tests.awkward import at
from tests.support import assert_rows_equal, create_df

LOADED_AT = at(5, 20)


def create_attributes_df(spark, rows):
    """Create a single-category attributes DataFrame from ``(name, seller code, label, value)`` tuples."""
    full_rows = [
        (row_id, name, "Alfa", seller, None, "Molas", label, value, LOADED_AT)
        for row_id, (name, seller, label, value) in enumerate(rows)
    ]
    return create_df(spark, full_rows, SCHEMAS["product_attributes"])


def create_measurements_df(spark, label, values):
    return create_attributes_df(
        spark, [("Mola", str(n), label, text) for n, text in enumerate(values)]
    )


def create_aliases_df(spark, pairs):
    return create_df(
        spark, [(*pair, LOADED_AT) for pair in pairs], SCHEMAS["code_aliases"]
    )


def create_vehicles_df(spark, rows, loaded_at=LOADED_AT):
    """Create a single-model vehicles DataFrame from ``(code, make, year, trim)`` tuples."""
    full_rows = [
        (code, "Alfa", make, "Gol", year, trim, loaded_at)
        for code, make, year, trim in rows
    ]
    return create_df(spark, full_rows, SCHEMAS["vehicle_store"])


def test_rejected_measures_are_quarantined_with_raw_text(spark, lake):
    df = create_measurements_df(spark, "Altura (cm)", ["1,5", "1.234,5", " ", " 3 kg"])
    parsed = measures.parse_measures(lake, df).select("status", "value")
    assert_rows_equal(
        parsed,
        [("ok", 1.5), ("recovered", 1234.5), ("missing", None), ("rejected", None)],
    )
    assert_rows_equal(
        load(lake.table(measures.REJECTED_MEASURES_TABLE)),
        [(3, "3", "altura_cm", " 3 kg")],
    )


def test_explicit_and_implied_units_are_repaired(spark):
    raw_values = [*["2"] * 5, "1500", "20", "250 G", " 3,5kg ", "4 cm", "n/d", None]
    repairs = suggest_unit_repairs(
        create_measurements_df(spark, "Peso Bruto (Kg)", raw_values)
    )
    expected = [
        ("1500", "implied", 1.5),
        ("250 G", "written", 0.25),
        (" 3,5kg ", "written", 3.5),
    ]
    assert_rows_equal(repairs.select("valor_atributo", "evidence", "value"), expected)


def test_clean_catalog_deduplicates_product_vehicle_pairs(spark):
    products = [("Mola", "007"), ("MOLA", "007"), ("Solta", "9")]
    vehicles = [("K-1", "Ômega", 2000, "GL")] * 2
    vehicles += [
        ("k1", "OMEGA ", 2000, " GL"),
        ("K1", "Ômega", 9999, "GL"),
        ("K1", " ", 2000, "GL"),
    ]
    catalog = clean_catalog(
        create_attributes_df(spark, [(*product, None, None) for product in products]),
        create_aliases_df(spark, [("K1", "7"), ("0k.1", "07")]),
        create_vehicles_df(spark, vehicles),
    )
    expected = [
        ("Mola", "Alfa", "007", None, "Molas", "K1", "Ômega", "Gol", 2000, "GL"),
        ("Solta", "Alfa", "9", None, "Molas", *[None] * 5),
    ]
    assert_rows_equal(catalog, expected)


def test_overstated_years_are_detected_in_all_range_formats(spark):
    overstated = ["Mola 1999-2001", "Mola 2000/2005", "MOLA 2000 A 2002"]
    names = [*overstated, "Mola 2000 a 2001", "Mola 71999-20055", "Mola", None]
    result_df = claims.find_overstated_years(
        create_attributes_df(spark, [(name, "7", None, None) for name in names]),
        create_aliases_df(spark, [("K1", "7")]),
        create_vehicles_df(
            spark, [("K1", "A", year, "GL") for year in (2000, 2001, 9999)]
        ),
    )
    assert_rows_equal(result_df.select("nome_sku"), zip(overstated))


def test_only_fitments_missing_from_latest_pull_are_withdrawn(spark):
    vehicles = [("K1", "A", year, "GL") for year in (2000, 2001, 2002)]
    feed = create_vehicles_df(spark, vehicles[:1], at(6, 3)).union(
        create_vehicles_df(spark, vehicles[2:], at(6, 10))
    )
    attributes = create_attributes_df(spark, [("Mola", "7", None, None)])
    aliases = create_aliases_df(spark, [("K1", "7")])
    result_df = claims.find_withdrawn_fitments(
        attributes, aliases, create_vehicles_df(spark, vehicles), feed
    )
    assert_rows_equal(
        result_df.select("ano", "last_listed"), [(2000, at(6, 3)), (2001, LOADED_AT)]
    )


def test_engine_fields_are_parsed_from_whole_words_in_trim(spark):
    expected = [
        ("1.6 16V Flex Serra", 1600, 16, "flex"),
        ("Álcool 2,0", 2000, None, "alcool"),
        ("11.25 Reflex", None, None, None),
        (None, None, None, None),
    ]
    trims = create_df(spark, [row[:1] for row in expected], "complemento string")
    assert_rows_equal(
        with_engine_columns(trims).select("complemento", *ENGINE_FIELDS), expected
    )
