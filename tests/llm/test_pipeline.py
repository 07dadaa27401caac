from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from gearlake.operators import joins
from gearlake.session import materialize
from tests.llm.corpus import generate_text, records, with_conflicting_columns
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(1000, 60)


def write_tables(spark, folder, rows, labels):
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA)
    ).selectExpr("*", "1 AS kept", "2 AS epoch")
    docs_df.write.parquet(f"{folder}/documents.parquet")
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic corpus with a test case for each stage and return its directory."""
    texts = {n: generate_text(n, 120) for n in range(200)}
    texts |= {
        200 + n: generate_text(200 + n, 50).replace(" ", "### ") for n in range(30)
    }
    texts |= {
        300: texts[0],
        301: f"{texts[1]} more",
        302: None,
        303: "",
        304: "same " * 99,
    }
    texts |= {n: f"{generate_text(n, 80)} {n}|{PASSAGE}" for n in (400, 401)}
    rows = [
        (n, text, "en", "hot" if n % 5 else "rare", None) for n, text in texts.items()
    ]
    rows += [rows[2], (None, generate_text(500, 3000), None, None, None)]
    labels = [(n, int(n < 200)) for n in range(220)]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


@pytest.fixture(scope="module")
def outputs(spark, folder):
    """Return the output rows of each pipeline stage."""
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [records(df) for df in stage_dfs[1:]]


def count_doc_ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_quality_filter_drops_only_low_quality_documents_even_if_unlabelled(outputs):
    assert count_doc_ids(outputs[0]) == Counter(
        [*range(200), 2, 300, 301, 400, 401, None]
    )


def test_deduplication_keeps_one_document_per_group(outputs):
    assert count_doc_ids(outputs[1]) == Counter([*range(200), 400, 401, None])


def test_removes_only_later_occurrence_of_repeated_passage(outputs):
    before, after = (
        {row["doc_id"]: row["text"] for row in rows} for rows in outputs[1:3]
    )
    assert after == before | {401: before[401].removesuffix(f"|{PASSAGE}")}
    assert all(row["n_chars"] == len(row["text"]) for row in outputs[2])


def test_upsamples_rare_source_and_downsamples_dominant_source(outputs):
    before, after = (Counter(row["source"] for row in rows) for rows in outputs[2:4])
    assert after["rare"] > before["rare"] and after["hot"] < before["hot"]
    assert {(row["kept"], row["epoch"]) for row in outputs[3]} == {(1, 2)}


def test_packs_every_sampled_copy_of_a_document(outputs):
    assert count_doc_ids(
        row for row in outputs[4] if row["piece"] == 0
    ) == count_doc_ids(outputs[3])


def test_produces_same_pieces_without_broadcast_joins(
    spark, folder, outputs, monkeypatch, no_broadcast
):
    def count_pieces(rows):
        return Counter((row["doc_id"], row["piece"], row["ids"]) for row in rows)

    monkeypatch.setattr(joins, "row_bytes", lambda: lit(joins.MAX_BROADCAST_BYTES + 1))
    assert count_pieces(records(corpus_pipeline.run(spark, folder))) == count_pieces(
        outputs[4]
    )


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    assert (
        records(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))) == []
    )
