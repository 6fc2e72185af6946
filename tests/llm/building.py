"""Synthetic document builders for the corpus tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.frames import create_small_df

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "zo",
    "ñi",
    "qua",
    "bel",
    "dor",
    "ix",
    "öm",
    "pli",
    "ga",
)
DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


def generate_words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def perturb_text(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index, replacement in zip(
        rng.sample(range(len(words)), num_edits), generate_words(rng, num_edits)
    ):
        words[index] = replacement
    return " ".join(words)


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_small_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def make_documents_df(
    spark: SparkSession, texts: dict[int, str | None] | list[str | None]
) -> DataFrame:
    return make_df(
        spark,
        texts.items() if isinstance(texts, dict) else enumerate(texts),
        DOCUMENTS_SCHEMA,
    )


def make_dirty_documents_df(
    spark: SparkSession, texts: dict[int, str | None], *conflicting_columns: str
) -> DataFrame:
    """Build documents with a duplicate row, a duplicate ID with null text, a null ID and conflicting column names."""
    first_id = next(iter(texts))
    rows = [
        *texts.items(),
        (first_id, texts[first_id]),
        (first_id, None),
        (None, texts[first_id]),
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", *(f"'other' AS {name}" for name in conflicting_columns)
    )
