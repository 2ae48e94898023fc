"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All but the last preserve their input columns, whatever their names. Every stage processes long
texts without truncation, accepts nulls in any column, and returns empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shorecount.llm import line_dedup, mixing, near_dedup, quality, queries
from shorecount.llm.inputs import read_table
from shorecount.session import build_session, stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds derived from the labels.

    Null and empty texts are dropped. Duplicate rows get the same result. Thresholds are inclusive.
    """
    return quality.filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows across the corpus and drop documents that lose all words.

    The document with the lowest id keeps a shared window. Null and empty texts are kept, and
    duplicate rows get the same result.
    """
    return line_dedup.remove_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the lowest id per cluster.

    Null and empty texts, and rows with a null id, never match. Duplicate rows are kept once.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample whole documents so that each source reaches its target weight.

    Null and empty texts are dropped, a null source is its own group, and duplicate rows get the
    same result.
    """
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence of 4,096 token ids, with the document spans it contains.

    A null or empty text becomes a single end token. Duplicate rows are each packed separately.
    """
    return queries.training_sequences(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Pack a corpus into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
