"""Named queries that each run one corpus operator, with standard settings, on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.boilerplate import remove_boilerplate
from tallyhouse.llm.chat import format_windows
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.language import identify_language, learn_profiles
from tallyhouse.llm.near_duplicates import find_near_duplicate_groups
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.llm.packing import pack_sequences, explode_pieces
from tallyhouse.llm.repeats import remove_duplicate_substrings
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.warc import parse_page_id, read_archives, write_archives
from tallyhouse.sources.scratch import new_scratch_path

TOKEN_LIMIT = 1024
LANGUAGE_FOLDS = 5
QUERY_ID_STEP = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings; return per-document counts and a digest of the remaining text."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        (_text_bytes() - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, then read back and verify each record and return its metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    content_length = F.col("http_headers")["content-length"].cast("long")
    return read_archives(spark, archive_dir).select(
        parse_page_id(headers["warc-record-id"]).alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the number of characters that fit within the token limit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    counts_df = count_tokens(docs, TOKEN_LIMIT)
    return counts_df.select(
        "doc_id", _text_bytes().alias("n_bytes"), "n_tokens", over_limit, "fit_chars"
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training windows with loss masks."""
    return format_windows(read_table(spark, data_dir, "conversations"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus using its own source mixture and return the position of each document piece."""
    return explode_pieces(
        pack_sequences(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles trained without the 20% ``held_out`` split."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    profiles = learn_profiles(docs.filter("NOT held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), profiles).drop(
        "text"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours for every fiftieth vector id, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors, k=5
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs).select("doc_id", "n_lines", "n_removed", "text")
