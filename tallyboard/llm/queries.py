"""Queries that run each operator on a full corpus table with its production parameters.

The corpus folder contains the `documents`, `labels`, `embeddings` and `pages` Parquet tables. Large
outputs are reported as digests so that runs can be compared cheaply.
"""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm import bpe, packing, quality
from tallyboard.llm.extraction import fit_block_labeller
from tallyboard.llm.fragments import TOKEN_DTYPE, tokenizer_file
from tallyboard.llm.frames import ensure_parallelism
from tallyboard.llm.language import LanguageModel, fit_language_model
from tallyboard.llm.neighbours import build_index
from tallyboard.llm.sharding import shard_documents
from tallyboard.llm.simhash import near_duplicate_groups
from tallyboard.llm.substrings import remove_repeated_spans
from tallyboard.llm.texts import map_texts
from tallyboard.llm.top_k import top_inner_products

BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents with enough parallelism for compute-bound operators."""
    return ensure_parallelism(read_table(spark, folder, "documents"))


def language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Train the language identification model on three quarters of the documents."""
    return fit_language_model(
        read_table(spark, folder, "documents").filter(~_in_language_fold())
    )


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Train the quality model on two thirds of the labels."""
    train_labels = read_table(spark, folder, "labels").filter(~_in_quality_fold())
    return quality.fit_quality_model(
        read_table(spark, folder, "documents"), train_labels
    )


def build_token_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the token chunks for packing, each with a CRC-32 checksum of its token ids."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.tokenize_and_chunk(documents, tokenizer_path, END_OF_DOCUMENT)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    prediction = language_model(spark, folder).predict("text")
    return read_table(spark, folder, "documents").select(
        "doc_id",
        _in_language_fold().alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other vectors by integer inner product for every fiftieth vector."""
    embeddings = read_table(spark, folder, "embeddings")
    return top_inner_products(embeddings.filter("vec_id % 50 = 0"), embeddings, k=5)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans seen in earlier documents; return word counts and a digest of what remains."""
    deduplicated = remove_repeated_spans(
        read_documents(spark, folder), with_counts=True
    )
    digest = map_texts(_word_digests, "string", "text")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    encoded = bpe.encode(read_documents(spark, folder), vocabulary)
    return bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        f"length(ids) DIV {TOKEN_DTYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size."""
    return shard_documents(
        read_table(spark, folder, "documents"), shards=16
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest doc_id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    chunks = build_token_chunks(read_documents(spark, folder), tokenizer_dir)
    return packing.pack(chunks.drop("ids"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted class and whether its label was held out."""
    score = quality_model(spark, folder).score("text")
    scored = read_table(spark, folder, "documents").select(
        "doc_id", _in_quality_fold().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, along with its character count."""
    pages = read_table(spark, folder, "pages")
    text = fit_block_labeller(pages).main_text("html")
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search the hash index for ten approximate nearest neighbours of every hundredth vector."""
    embeddings = read_table(spark, folder, "embeddings")
    return build_index(embeddings, k=10).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def _word_digests(texts: pa.Array) -> pa.Array:
    """Return each text's SHA-256 after splitting on ASCII whitespace and joining with one space."""
    normalised = (
        b" ".join(text.split()) for text in texts.cast(pa.binary()).to_pylist()
    )
    return pa.array([sha256(words).hexdigest() for words in normalised], pa.string())


def _in_language_fold() -> Column:
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def _in_quality_fold() -> Column:
    return F.expr("crc32(string(doc_id)) % 3 <=> 1")
