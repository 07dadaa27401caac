"""Queries that run each operator on a full table, replacing large outputs with digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, size

from gearlake.llm import warc
from gearlake.llm.chat import format_reply_trees, thread_by_turn
from gearlake.llm.chat_template import ChatTemplate
from gearlake.llm.embeddings import find_near_duplicate_vectors
from gearlake.llm.licenses import scan_licenses
from gearlake.llm.minhash import find_near_duplicates
from gearlake.llm.mixing import mix_sources
from gearlake.llm.packing import pack_pieces
from gearlake.llm.quality import BASE_SIGNALS, apply_quality_rules, calibrate_cutoffs
from gearlake.llm.ranges import total_span_length
from gearlake.llm.rows import text_or_empty
from gearlake.llm.signatures import MinHash
from gearlake.llm.substrings import remove_repeated_passages
from gearlake.llm.suffixes import remove_repeated_bytes
from gearlake.llm.tokens import token_count, tokenize_into_pieces
from gearlake.session import create_temp_folder


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and verdict, calibrated per language on ``labels``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cutoffs = calibrate_cutoffs(docs, read_corpus_table(spark, data_dir, "labels"))
    evaluated = apply_quality_rules(docs, cutoffs)
    return evaluated.select(
        "doc_id", *BASE_SIGNALS, "base_failed", "kept", "failed_rules"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component at a cosine similarity threshold of 0.9."""
    grouped = find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component at a Jaccard threshold of 0.85 on five-word shingles."""
    grouped = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHash(percent=85)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their positions and checksums."""
    pieces = tokenize_into_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the earliest occurrence.

    Returns each document's removal counts and a digest of its remaining bytes.
    """
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_span_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in a corpus-sized mix of nearly balanced sources."""
    mixed = mix_sources(read_corpus_table(spark, data_dir, "documents"), token_count())
    return mixed.select("doc_id", "source", "epoch", "position", "n_tokens", "weight")


def compute_chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format transcripts, parse them back, and hash the turns and the text in the loss spans."""
    chats = format_reply_trees(thread_by_turn(turns), template=template)
    decoded = chats.withColumns(
        {
            "turns": template.parse(col("formatted")),
            "trained": template.under_mask(col("formatted"), col("loss_spans")),
        }
    )
    return decoded.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(concat_ws('', transform(turns, t -> concat(t.role, '\n', t.text, '\n'))), 256)"
        " AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the locations of their notices."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "altered", "notices")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that also occur in an earlier document.

    Returns each document's total and removed word counts and a digest of its remaining text.
    """
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        total_span_length(col("removed")).alias("n_removed"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def page_archive_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``folder`` (temporary by default) and index the archives."""
    folder = folder or create_temp_folder(spark).uri
    files = warc.write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    return warc.build_page_index(warc.read_archives(files)).drop("url")
