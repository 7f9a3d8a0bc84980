"""From raw documents to packed training sequences, in five stages.

    spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER

Each stage takes the session, the previous stage's output and the corpus folder, which holds the
training tables for the two classifiers. All stages except the last preserve the input schema,
including extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.frames import stage_with_shuffle_cleanup
from tallyboard.llm.language import filter_by_language_score
from tallyboard.llm.packing import assemble_sequences, pack
from tallyboard.llm.quality import filter_by_quality_score
from tallyboard.llm.queries import (
    language_model,
    quality_model,
    read_documents,
    build_token_chunks,
)
from tallyboard.llm.simhash import drop_near_duplicates
from tallyboard.llm.substrings import remove_repeated_spans
from tallyboard.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or is not in a corpus language.

    The filter depends only on the text, so duplicate rows are all kept or all dropped.
    """
    return filter_by_language_score(docs, language_model(spark, sf_dir))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, blank or mostly low-quality lines.

    Duplicate rows are all kept or all dropped.
    """
    return filter_by_quality_score(docs, quality_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest doc_id (nulls last) in each group of near-duplicates.

    Exact duplicates are also removed, and all texts with no words form a single group.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that also occur in a document with a smaller doc_id and recompute `n_chars`.

    No rows are dropped. The text is unchanged if it or the doc_id is null.
    """
    cleaned = remove_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks, with their token `ids`, into sequences.

    Null text is treated as empty.
    """
    packed = pack(build_token_chunks(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", identify_language),
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stage_with_shuffle_cleanup(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    arguments = parser.parse_args()
    with build_session() as spark:
        assemble_sequences(run(spark, arguments.corpus)).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
