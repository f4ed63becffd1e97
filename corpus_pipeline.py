"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and
processes the full output of the previous stage. All stages except the last preserve the input columns,
including any extra ones. Empty input produces empty output. There is no limit on text length.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.boilerplate import BoilerplateRule, clean_documents
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.language import filter_by_language, learn_profiles
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_sequences, explode_pieces
from tallyhouse.llm.queries import read_table
from tallyhouse.session import build_session, get_submitted_settings
from tallyhouse.sources.scratch import new_scratch_path, temporary_pins


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match a language profile learned from the labelled documents.

    Drops texts that are null, empty, have no letters or use a script that no profile covers.
    Labels are optional per document, but with no labels at all the result is empty.
    """
    return filter_by_language(docs, learn_profiles(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more sources from all but their first document; recompute ``n_chars``.

    Documents left with no lines are dropped. Null texts and duplicate rows are kept.
    """
    cleaned_df = clean_documents(docs, BoilerplateRule(spare_first=True))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by smallest id. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences using the corpus's source mixture. Returns one row per piece, with ids."""
    return explode_pieces(pack_sequences(docs))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result under the stage's name and reading it back."""
    output_root = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_pins():
            stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the result of each stage")
    options = parser.parse_args()
    run(
        build_session("corpus_pipeline", get_submitted_settings()),
        options.data_dir,
        options.output_dir,
    )
