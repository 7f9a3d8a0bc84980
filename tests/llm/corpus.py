"""Small synthetic corpora: text in artificial languages, low-quality text and edge-case rows."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka ki ku ta to na ni ma mo ra".split(),
    "bb": "sch ung ber keit ach ö ein ver ge lich".split(),
    "cc": "да не по сто ров ли ка ми ться ой".split(),
}

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """row document cuts score fingerprint component_id part first stop bucket draw size node
    shard slot digest ids piece length offset sequence_id n_words id vector code quality""".split()


def prose(dice: Random, words: int, lang: str = "aa") -> str:
    """Generate random text with about ten words per sentence and thirty per line."""
    parts, is_sentence_start = [], True
    for remaining in reversed(range(words)):
        word = "".join(dice.choices(SYLLABLES[lang], k=dice.randint(1, 4)))
        parts.append(word.capitalize() if is_sentence_start else word)
        is_sentence_start = not remaining or dice.random() < 0.1
        parts.append(dice.choice([". ", ". ", ".\n"]) if is_sentence_start else " ")
    return "".join(parts).rstrip()


def junk(dice: Random, words: int, lang: str = "aa") -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    text = prose(dice, words, lang)
    return dice.choice(
        [
            text.replace(" ", "### "),
            text.upper().replace(" ", "!! "),
            f"{text.split()[0]} " * words,
        ]
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    rng = Random(99)
    duplicate_text = prose(rng, 40)
    null_id_text = prose(rng, 30)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "12 34 -- !!"),
        (9005, "Kato"),
        (9006, "\n Nima  KURA\tmo\xa0to\u2003ki \x00 \x1c \U0001f600 e\u0301 "),
        (9007, prose(rng, 60_000)),
        (9008, "ka" * 20_000),
        (9009, duplicate_text),
        (9009, duplicate_text),
        (9010, prose(rng, 30)),
        (9010, f"{prose(rng, 30)} {duplicate_text}"),
        (None, null_id_text),
        (None, duplicate_text),
        (None, None),
        (2**63 - 1, f"{null_id_text} {duplicate_text}"),
        (-(2**63), prose(rng, 30)),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text[, lang]) rows, plus all conflicting columns."""
    padded_rows = [
        (id, text, lang[0] if lang else None, None, None) for id, text, *lang in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).coalesce(3)
    )


def make_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(embeddings_df.coalesce(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
