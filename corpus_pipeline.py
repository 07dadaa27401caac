"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's documents and the input table directory.
All stages except the last preserve their input columns. See each operator's docstring for how it
handles nulls, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from gearlake.llm.minhash import drop_near_duplicates
from gearlake.llm.mixing import mix_sources
from gearlake.llm.packing import pack_pieces, build_sequences
from gearlake.llm.quality import apply_quality_rules, calibrate_cutoffs
from gearlake.llm.queries import read_corpus_table
from gearlake.llm.suffixes import without_repeated_bytes
from gearlake.llm.tokens import token_count, tokenize_into_pieces
from gearlake.session import build_session, materialize, release


def _wrap_input_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus the full row as a struct, so operator outputs can't overwrite it."""
    return docs.select(*input_cols, struct("*").alias("row"))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or per-language cutoffs calibrated on ``labels``."""
    cutoffs = calibrate_cutoffs(docs, read_corpus_table(spark, sf_dir, "labels"))
    evaluated = apply_quality_rules(_wrap_input_row(docs, "text", "lang"), cutoffs)
    return evaluated.filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, similarity 0.8)."""
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and drop documents left empty."""
    deduplicated = without_repeated_bytes(docs, drop_emptied=True)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Balance sources at the same total token count; upsampled documents become duplicate rows."""
    mixed = mix_sources(
        _wrap_input_row(docs, "doc_id", "text", "source"), token_count()
    )
    return mixed.select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ids and its position in a 2,048-token sequence."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_strings),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline and write its training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args()
    build_sequences(run(build_session(), options.tables)).write.parquet(options.output)


if __name__ == "__main__":
    main()
