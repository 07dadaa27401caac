"""Test the five business questions on a small catalog with hand-computed results."""

import pytest

from gearlake.plans import questions
from tests.awkward import at, write_tables
from tests.support import assert_rows_equal

# (seller code, category) pairs. "s3" has no alias, and a null code never matches in a join.
PRODUCTS = [
    ("s1", "Molas"),
    ("s1", "Molas"),
    ("s2", None),
    ("s3", "Filtros"),
    (None, "Molas"),
]

# A, B and C match a product. D's alias differs from "s1" in case, and E has a null alias.
ALIASES = [
    ("A", "s1"),
    ("A", "s1"),
    ("B", "s1"),
    ("B", "s2"),
    ("C", "s2"),
    (None, "s2"),
]
ALIASES += [("D", "S1"), ("E", None)]

# Fiat Uno, Fiat with a null model and VW Gol tie at two codes, as do 2001 and the null year.
FITMENTS = [
    *[(code, "Fiat", "Uno", 2001) for code in "AAB"],
    *[(code, "Fiat", None, None) for code in "AB"],
    *[(code, "VW", "Gol", 2001) for code in "ABDE"],
    *[(code, None, "Zafira", 1990) for code in "ABC"],
    ("A", "Audi", "", 9999),
]

EXPECTED_RESULTS = {
    questions.unique_products: [(3,)],
    questions.unique_products_by_category: [("Molas", 2), (None, 2), ("Filtros", 0)],
    questions.unique_vehicles_by_product: [("A", 3), ("B", 2), ("C", 0)],
    questions.best_covered_vehicle: [("Fiat", "Uno", 2)],
    questions.best_covered_year: [(2001, 2)],
    questions.vehicle_maxima_as_written: [("VW", "Uno", 2)],
    questions.year_maxima_as_written: [(9999, 2)],
    questions.warehouse_questions_report: [
        (1, None, None, 3),
        *[(2, "Molas", None, 2), (2, None, None, 2), (2, "Filtros", None, 0)],
        *[(3, "A", None, 3), (3, "B", None, 2), (3, "C", None, 0)],
        (4, "Fiat", "Uno", 2),
        (5, "2001", None, 2),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_handles_ties_null_groups_and_zero_counts(spark, tmp_path, job):
    loaded_at = at(5, 20)
    tables = {
        "product_attributes": [
            (row_id, "Mola", None, seller, None, category, None, None, loaded_at)
            for row_id, (seller, category) in enumerate(PRODUCTS)
        ],
        "code_aliases": [(*alias, loaded_at) for alias in ALIASES],
        "vehicle_store": [
            (code, None, *vehicle, "GL", loaded_at) for code, *vehicle in FITMENTS
        ],
    }
    assert_rows_equal(job(spark, write_tables(tmp_path, tables)), EXPECTED_RESULTS[job])
