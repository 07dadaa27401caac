"""Evaluate the models on held-out data and verify their reported metrics in Python."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean, median

import pytest
from pyspark.sql.functions import expr

from gearlake.columns import PRODUCT_KEY
from gearlake.models import fitments
from gearlake.models.alias_matches import alias_match_model, rank_codes
from gearlake.models.categories import category_prediction, predict_categories
from gearlake.models.fitments import fitment_suggestions
from gearlake.models.weights import gross_weight_prediction, predict_weights
from gearlake.sources.tables import SCHEMAS, read_table
from tests.awkward import at
from tests.support import (
    assert_rows_equal,
    database,
    create_df,
    collect_rows,
    get_sample_dir,
    run_duckdb_query,
)

FIRST_ROW_ID_SQL = f"min(row_id) OVER (PARTITION BY {', '.join(PRODUCT_KEY)})"


def report(lake, model):
    return lake.table(f"reports/{model}").read().first()


def get_vehicles_by_code(data_dir, table):
    vehicles_by_code = defaultdict(set)
    for row in run_duckdb_query(
        data_dir, f"SELECT DISTINCT codigo_fabricante, marca, modelo FROM {table}"
    ):
        if None not in row:
            vehicles_by_code[row[0]].add(row[1:])
    return vehicles_by_code


def get_validated_suggestions(spark, data_dir, lake):
    """Return suggested vehicles by code, after validating their novelty, count and rank order."""
    known = get_vehicles_by_code(data_dir, "vehicle_store")
    ranked = defaultdict(list)
    for code, rank, *vehicle, score in sorted(
        collect_rows(fitment_suggestions(spark, data_dir, lake))
    ):
        ranked[code].append((rank, tuple(vehicle), score))
    assert set(ranked) <= set(known)
    all_vehicles = set().union(*known.values())
    suggested = {code: {vehicle for _, vehicle, _ in ranked[code]} for code in known}
    for code, vehicles in suggested.items():
        candidates = all_vehicles - known[code]
        scores = [score for *_, score in ranked[code]]
        assert vehicles <= candidates and len(vehicles) == min(5, len(candidates))
        assert [rank for rank, *_ in ranked[code]] == list(range(1, len(vehicles) + 1))
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)
    return suggested


def test_category_holdout_accuracy_meets_threshold(spark, lake):
    products = category_prediction(spark, get_sample_dir("sf0.01"), lake).collect()
    train_categories = {
        product.categoria for product in products if not product.held_out
    } - {None}
    assert all(
        product.predicted in train_categories and 0 <= product.confidence <= 1
        for product in products
    )
    holdout = [p for p in products if p.held_out and p.categoria is not None]
    accuracy = mean(product.predicted == product.categoria for product in holdout)
    assert accuracy >= 0.75
    assert report(lake, "category_prediction").accuracy == pytest.approx(accuracy)


def test_category_prediction_does_not_leak_own_or_holdout_labels(spark):
    def collect_predictions(categories):
        names = ["Mola Gol", "Filtro de Ar", None]
        rows = [
            (n, names[n % 3], None, str(n), None, category, "Cor", None, at(6, 1))
            for n, category in enumerate(categories)
        ]
        predictions = predict_categories(
            create_df(spark, rows, SCHEMAS["product_attributes"])
        ).collect()
        return {int(row.codigo): (row.predicted, row.confidence) for row in predictions}

    labels = ["Molas", "Filtros", "Outros"] * 7
    baseline = collect_predictions(labels)
    assert (
        collect_predictions([c if n % 5 else "Errada" for n, c in enumerate(labels)])
        == baseline
    )
    assert collect_predictions([*labels[:3], "Filtros", *labels[4:]])[3] == baseline[3]


def test_weight_model_outperforms_category_median_baseline(spark, lake):
    products = gross_weight_prediction(spark, get_sample_dir("sf0.01"), lake).collect()
    assert all(0 < product.predicted_kg < math.inf for product in products)
    labeled = [product for product in products if (product.peso_bruto_kg or 0) > 0]
    training = [(p.categoria, p.peso_bruto_kg) for p in labeled if not p.held_out]

    def predict_category_median(product):
        category_weights = [
            weight for category, weight in training if category == product.categoria
        ]
        return median(category_weights or [weight for _, weight in training])

    def compute_error(predict):
        return median(
            abs(predict(p) / p.peso_bruto_kg - 1) for p in labeled if p.held_out
        )

    model_error = compute_error(lambda product: product.predicted_kg)
    baseline_error = compute_error(predict_category_median)
    assert model_error <= 0.8 * baseline_error
    metrics = report(lake, "gross_weight_prediction")
    assert metrics.model_error == pytest.approx(model_error, rel=0.05)
    assert metrics.baseline_error == pytest.approx(baseline_error, rel=0.05)


def test_weight_predictions_handle_edge_cases_and_ignore_holdout_labels(
    spark, awkward_dir
):
    attributes = read_table(spark, awkward_dir, "product_attributes")
    is_holdout_weight = (
        f"{FIRST_ROW_ID_SQL} % 5 = 0 AND lower(nome_atributo) LIKE 'peso%'"
    )
    modified_df = attributes.withColumn(
        "valor_atributo", expr(f"if({is_holdout_weight}, '77', valor_atributo)")
    )
    baseline = collect_rows(
        predict_weights(attributes).select(*PRODUCT_KEY, "predicted_kg")
    )
    assert len(baseline) == attributes.select(*PRODUCT_KEY).distinct().count()
    assert all(0 < row[-1] < math.inf for row in baseline)
    assert_rows_equal(
        predict_weights(modified_df).select(*PRODUCT_KEY, "predicted_kg"), baseline
    )


@pytest.mark.parametrize(
    ("row_id", "category", "weight"), [(5, None, None), (6, "Molas", 2.0)]
)
def test_models_handle_zero_or_one_training_product(spark, row_id, category, weight):
    row = row_id, None, None, None, None, "Molas", "Peso Bruto (Kg)", "2", at(6, 1)
    attributes = create_df(spark, [row], SCHEMAS["product_attributes"])
    assert_rows_equal(predict_categories(attributes).select("predicted"), [(category,)])
    assert_rows_equal(predict_weights(attributes).select("predicted_kg"), [(weight,)])


def test_suggestion_hit_rate_is_at_least_twice_popularity_baseline(spark, lake):
    data_dir = get_sample_dir("sf0.01")
    known, incoming = (
        get_vehicles_by_code(data_dir, name)
        for name in ("vehicle_store", "vehicle_feed")
    )
    code_counts = Counter(
        vehicle for vehicles in known.values() for vehicle in vehicles
    )
    popular = sorted(code_counts, key=lambda vehicle: (-code_counts[vehicle], vehicle))
    added = {
        code: new
        for code in known
        if (new := (incoming[code] - known[code]) & set(popular))
    }
    baseline = {
        code: [v for v in popular if v not in known[code]][:5] for code in added
    }

    def compute_hit_rate(suggested):
        return mean(not new.isdisjoint(suggested[code]) for code, new in added.items())

    hit_rates = compute_hit_rate(
        get_validated_suggestions(spark, data_dir, lake)
    ), compute_hit_rate(baseline)
    assert hit_rates[0] >= 2 * hit_rates[1]
    assert report(lake, "fitment_suggestions") == pytest.approx(
        (len(added), *hit_rates)
    )


def test_returns_fewer_suggestions_only_when_candidates_are_exhausted(
    spark, lake, awkward_dir
):
    assert (
        min(map(len, get_validated_suggestions(spark, awkward_dir, lake).values())) < 5
    )


def test_alias_model_recovers_held_out_links(spark, lake, tmp_path):
    conn = database(get_sample_dir("sf0.01"))
    is_holdout = "md5(alias) < '4'"
    for name in ("product_attributes", "vehicle_store"):
        conn.table(name).write_parquet(str(tmp_path / f"{name}.parquet"))
    train_aliases = conn.sql(f"FROM code_aliases WHERE ({is_holdout}) IS NOT TRUE")
    train_aliases.write_parquet(str(tmp_path / "code_aliases.parquet"))
    holdout_links = set(
        conn.sql(
            f"""SELECT alias, codigo_fabricante FROM code_aliases
                SEMI JOIN vehicle_store USING (codigo_fabricante)
                SEMI JOIN product_attributes ON codigo = alias WHERE {is_holdout}"""
        ).fetchall()
    )
    proposals = alias_match_model(spark, str(tmp_path), lake).collect()
    linked_aliases = {
        alias
        for code, alias, _ in collect_rows(train_aliases.to_arrow_table())
        if code is not None
    }
    assert all(
        p.codigo not in linked_aliases and 0 < p.probability < 1 and p.rank <= 3
        for p in proposals
    )
    top1_hits = [
        p
        for p in proposals
        if p.rank == 1 and (p.codigo, p.codigo_fabricante) in holdout_links
    ]
    assert len(top1_hits) >= 0.8 * len({alias for alias, _ in holdout_links})
    assert report(lake, "alias_match_model").first_right >= 0.6


def test_wide_code_scores_match_pairwise_scores(spark, monkeypatch):
    pairs = [("wide", f"w{n:02}") for n in range(60)] + [("part", "w30")]
    pairs += [(f"one{n}", "popular") for n in range(2)] + [
        (f"x{n}", f"a{n}") for n in range(400)
    ]
    rows = [(code, None, "M", model, 2000, "", at(5, 1)) for code, model in pairs]
    store_df = create_df(spark, rows, SCHEMAS["vehicle_store"])
    expected = [(f"w{n:02}", round(1 / 59 / 3, 9) + 1 / len(pairs)) for n in range(2)]
    for wide_threshold in (50, 100):
        monkeypatch.setattr(fitments, "WIDE_VEHICLES", wide_threshold)
        monkeypatch.setattr(fitments, "MIN_CONFIDENCE", 0.001)
        suggestions, _ = fitments.suggest_fitments(store_df, store_df, 2)
        part_suggestions = suggestions.filter("codigo_fabricante = 'part'")
        assert_rows_equal(part_suggestions.select("modelo", "score"), expected)


def brute_force_top_k(models_by_code, k):
    """Score every model a code does not yet fit and return its top k as ``(code, rank, model, score)``."""
    counts = Counter(model for models in models_by_code.values() for model in models)
    top_rows = []
    for code, known in models_by_code.items():
        evidence = Counter()
        for models in filter(known.intersection, models_by_code.values()):
            overlap_weight = sum(1 / (counts[model] + 1) for model in models & known)
            evidence.update(
                {model: overlap_weight / (len(models) - 1) for model in models - known}
            )
        scores = {
            m: round(evidence[m], 9) + counts[m] / counts.total()
            for m in set(counts) - known
        }
        ranked = sorted(
            (-score, -counts[model], model) for model, score in scores.items()
        )
        top_rows += [
            (code, rank, m, scores[m]) for rank, (*_, m) in enumerate(ranked[:k], 1)
        ]
    return top_rows


def collect_suggestions(spark, models_by_code, k):
    rows = [
        (code, None, "M", m, 2000, "", at(5, 1))
        for code in models_by_code
        for m in models_by_code[code]
    ]
    store_df = create_df(spark, rows, SCHEMAS["vehicle_store"])
    suggestions, _ = fitments.suggest_fitments(store_df, store_df, k)
    return collect_rows(
        suggestions.select("codigo_fabricante", "rank", "modelo", "score")
    )


def test_top_suggestion_sums_evidence_from_weak_rules_and_multiple_wide_codes(spark):
    def make_fitments(code, size, *models):
        return {code: {*models, *[f"{code}-{n}" for n in range(size - len(models))]}}

    models_by_code = {"narrow part": {"a", "b"}, "wide part": {"c"}}
    models_by_code |= make_fitments("n1", 30, "a", "by rules") | make_fitments(
        "n2", 30, "b", "by rules"
    )
    models_by_code |= make_fitments("w1", 55, "c")
    models_by_code |= make_fitments("w2", 60, "c", "by wide codes") | make_fitments(
        "w3", 60, "c", "by wide codes"
    )
    models_by_code |= {
        f"common{n}": {f"popular{m}" for m in range(8)} for n in range(3)
    }
    actual = collect_suggestions(spark, models_by_code, 2)
    top_models = {code: model for code, rank, model, _ in actual if rank == 1}
    assert (top_models["narrow part"], top_models["wide part"]) == (
        "by rules",
        "by wide codes",
    )
    assert_rows_equal(actual, brute_force_top_k(models_by_code, 2))


def test_suggestions_match_brute_force_scoring(spark):
    rng = random.Random(1)
    models = [f"m{n:03}" for n in range(250)]
    sizes = [1, 2, 3] * 30 + [20, 35, 50] * 5 + [51, 60, 90] * 2
    models_by_code = {
        f"c{n}": set(rng.sample(models, size)) for n, size in enumerate(sizes)
    }
    assert_rows_equal(
        collect_suggestions(spark, models_by_code, 5),
        brute_force_top_k(models_by_code, 5),
    )


def test_long_models_and_short_codes_match_with_probabilities_independent_of_k(spark):
    names = {
        "s1": "Mola Grand New Sport Wagon",
        "s2": "Mola K7",
        "s3": "Mola Gol",
        "s4": "Gol",
    }
    models = {
        "A1": "Grand New Sport Wagon",
        "K7": "Uno",
        **{f"G{n}": "Gol" for n in range(9)},
    }
    tables = {
        "product_attributes": [
            (n, name, "Alfa", seller, None, None, None, None, at(5, 1))
            for n, (seller, name) in enumerate(names.items(), 1)
        ],
        "code_aliases": [("G8", "s3", at(5, 1)), ("G0", "s4", at(5, 1))],
        "vehicle_store": [
            (c, "Alfa", "M", m, 2000, "", at(5, 1)) for c, m in models.items()
        ],
    }
    inputs = [create_df(spark, rows, SCHEMAS[name]) for name, rows in tables.items()]
    columns = "codigo", "codigo_fabricante", "probability"
    small_k_rows, large_k_rows = (
        collect_rows(rank_codes(*inputs, k).filter("rank = 1").select(*columns))
        for k in (1, 9)
    )
    assert_rows_equal(small_k_rows, large_k_rows)
    assert {("s1", "A1"), ("s2", "K7")} <= {row[:2] for row in small_k_rows}


def collect_proposals(spark, products, links, vehicles, k):
    """Return the ranked candidate codes for each product.

    Products are ``(seller code, name, manufacturer)`` tuples and vehicles are
    ``(code, manufacturer, model, year)`` tuples.
    """
    tables = {
        "product_attributes": [
            (n, name, manufacturer, seller, None, None, None, None, at(5, 1))
            for n, (seller, name, manufacturer) in enumerate(products, 1)
        ],
        "code_aliases": [(code, seller, at(5, 1)) for code, seller in links],
        "vehicle_store": [
            (c, manufacturer, "M", m, year, "", at(5, 1))
            for c, manufacturer, m, year in vehicles
        ],
    }
    ranked = rank_codes(
        *[create_df(spark, rows, SCHEMAS[name]) for name, rows in tables.items()], k
    )
    columns = "codigo", "rank", "codigo_fabricante", "probability", "evidence", "rivals"
    return sorted(collect_rows(ranked.filter("rank IS NOT NULL").select(*columns)))


def test_code_sorted_last_for_two_common_features_ranks_first_overall(spark):
    spans = [(f"A{n}", "Gol", 1990) for n in range(5)] + [
        (f"B{n}", "Uno", 2000) for n in range(5)
    ]
    spans += [("Z9", "Gol", 1990), ("Z9", "Uno", 2000)]
    vehicles = [
        (c, "Alfa", model, year)
        for c, model, start_year in spans
        for year in (start_year, 2005)
    ]
    proposals = collect_proposals(
        spark, [("s1", "Mola Gol 2000 2005", "Alfa")], [], vehicles, 3
    )
    single_prob = 1 / 12
    combined_prob = 1 - (11 / 12) ** 2
    assert_rows_equal(
        [row[1:4] for row in proposals],
        [(1, "Z9", combined_prob), (2, "A0", single_prob), (3, "A1", single_prob)],
    )


def test_proposals_match_exhaustive_scoring(spark):
    rng = random.Random(1)
    models = ["Gol", "Uno", "Ka", "Fox", "Up", "Clio", "Palio", "Corsa"]
    products, links, vehicles, num_codes = [], [], [], 90
    for n in range(num_codes):
        manufacturer = rng.choice(["Alfa", "Beta"])
        spans = [
            (m, rng.randint(2000, 2008)) for m in rng.sample(models, rng.randint(1, 3))
        ]
        vehicles += [
            (f"C{n:02}", manufacturer, m, year)
            for m, start_year in spans
            for year in (start_year, 2010)
        ]
        products.append(
            (f"s{n % 80}", f"Mola {spans[0][0]} {spans[-1][1]} 2010", manufacturer)
        )
        links.append((f"C{n:02}", f"s{n % 80}"))
    top_proposals, all_proposals = (
        collect_proposals(spark, products, links[::2], vehicles, k)
        for k in (3, num_codes)
    )
    assert_rows_equal(top_proposals, [row for row in all_proposals if row[1] <= 3])
