"""End-to-end CLI tests, from landing files to reports. All input files are synthetic."""

import json
import uuid

import pytest

from gearlake import cli
from gearlake.jobs import discover_jobs, parse_settings
from gearlake.sources.lake import Lake
from gearlake.sources.layers import WAREHOUSE
from tests.awkward import SHEET_HEADER, at, workbook
from tests.support import assert_rows_equal

SHEET_ROWS = [
    SHEET_HEADER,
    ["Mola", "Alfa", "007", "Par", "Molas", "Peso Bruto (Kg)", "1,5"],
    ["Mola", "Alfa", "007", "Par", "Molas", "PESO BRUTO KG", "9"],
    ["Filtro", "Alfa", "S2", None, "Filtros", "Cor", "Preto"],
    ["Solto", None, "S3", None, None, None, None],
]


def make_listing_json(trims):
    record = {"Código Fabricante": "K1", "Marca": "A", "Modelo": "B", "Ano": "2000"}
    return json.dumps([record | {"Complemento": trims}] * 2)


@pytest.fixture
def gearlake(spark, monkeypatch):
    """Return a function that runs a CLI command in the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def result_of(spark, gearlake, tmp_path):
    """Return a function that runs a CLI command and reads its Parquet output."""

    def run(*args):
        output_dir = tmp_path / uuid.uuid4().hex
        gearlake(*args, "--output", output_dir)
        return spark.read.parquet(str(output_dir))

    return run


def test_builds_and_reports_on_two_batches(
    spark, gearlake, result_of, lake, tmp_path, capsys
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        "Código Fabricante,Alias\nK1,007\nK2,S2\nK1,7\n", "utf-8"
    )
    (landing_dir / "p.xlsx").write_bytes(workbook(SHEET_ROWS))
    (landing_dir / "cut.xlsx").write_bytes(workbook(SHEET_ROWS)[:100])
    (landing_dir / "1.json").write_text(make_listing_json("GL|GT"))
    build_args = [
        "build",
        "--aliases",
        landing_dir,
        "--workbooks",
        landing_dir,
        "--lake",
        lake.root,
    ]
    build_args += ["--database", lake.database]
    gearlake(*build_args, "--responses", landing_dir)

    (tmp_path / "page").write_text(make_listing_json("GL|LX"))
    (tmp_path / "urls.txt").write_text((tmp_path / "page").as_uri())
    gearlake(*build_args, "--service-urls", tmp_path / "urls.txt", "--export-files", 1)

    warehouse_df = spark.table(lake.table(WAREHOUSE).sql_name)
    columns = [
        "produto_nome_sku",
        "produto_codigo_original_fabricante",
        "produto_peso_bruto_kg",
    ]
    expected = [("Filtro", "K2", None, None), ("Solto", None, None, None)]
    expected += [("Mola", "K1", 1.5, trim) for trim in ("GL", "GT", "LX")]
    assert_rows_equal(warehouse_df.select(*columns, "veiculo_complemento"), expected)
    assert len(warehouse_df.inputFiles()) == 1

    expected_report = [(1, None, None, 2), (3, "K1", None, 1), (3, "K2", None, 0)]
    expected_report += [
        (2, "Molas", None, 1),
        (2, "Filtros", None, 1),
        (2, None, None, 0),
    ]
    expected_report += [(4, "A", "B", 1), (5, "2000", None, 1)]
    assert_rows_equal(result_of("report", "--lake", lake.root), expected_report)
    gearlake("report", "--lake", lake.root)
    assert "|4|A|B|1|" in capsys.readouterr().out.replace(" ", "")

    unlinked_df = result_of("run", "unlinked_products", lake.root).select(
        "codigo", "reason"
    )
    assert_rows_equal(unlinked_df, [("S2", "no_vehicle"), ("S3", "no_alias")])
    changes_df = result_of("run", "vehicle_pull_changes", lake.root).select(
        "complemento", "change"
    )
    assert_rows_equal(changes_df, [("GT", "removed"), ("LX", "added")])
    conflicts_df = result_of("run", "attribute_cell_conflicts", lake.root)
    assert_rows_equal(conflicts_df.select("kept_value", "latest_value"), [("1,5", "9")])


def test_job_applies_settings_and_writes_tables_to_lake(result_of, lake, awkward_dir):
    options = [
        "--set",
        "years=2001,2002",
        "--lake",
        lake.root,
        "--database",
        lake.database,
    ]
    invalid_df = result_of("run", "fitment_validation", awkward_dir, *options)
    valid_df = lake.table("silver/validated_vehicles").read()
    assert_rows_equal(valid_df.select("ano").distinct(), [(2001,), (2002,)])
    feed_df = lake.spark.read.parquet(f"{awkward_dir}/vehicle_feed.parquet").drop(
        "received_at"
    )
    assert_rows_equal(
        valid_df.union(invalid_df.drop("failed_columns")), feed_df.collect()
    )


def test_unknown_setting_error_lists_valid_settings(gearlake, awkward_dir):
    with pytest.raises(SystemExit, match=r"no setting 'top'; it has \['k'\]"):
        gearlake("run", "top_vehicles_per_category", awkward_dir, "--set", "top=1")


@pytest.mark.parametrize("text", ["2024-06-18", "2024-06-17T21:00-03:00"])
def test_timestamps_default_to_utc_unless_offset_is_given(text):
    job = discover_jobs()["silver_vehicles_as_of"]
    assert parse_settings(job, [f"moment={text}"]) == {"moment": at(6, 18)}


def test_ingest_command_loads_json_export(spark, gearlake, tmp_path, capsys):
    (tmp_path / "a.json").write_text('{"Ano Modelo": 2000}\n')
    options = ["--lake", tmp_path / "lake", "--json-schema", "`Ano Modelo` int"]
    gearlake("ingest", tmp_path / "a.json", "bronze/years", *options)
    assert "`catalog`.`bronze_years`: 1 rows" in capsys.readouterr().out
    bronze_df = Lake(spark, str(tmp_path / "lake")).table("bronze/years").read()
    assert bronze_df.columns == ["ano-modelo", "dt-insert"]


def test_list_command_prints_all_jobs(gearlake, capsys):
    gearlake("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
