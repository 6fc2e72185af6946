"""Corpus preprocessing pipeline: toxicity filtering, line and document deduplication, decontamination, tokenization.

Each stage consumes the full output of the previous one, and all but the last preserve the input columns.
Rows with a null `doc_id` are dropped and the rest are deduplicated by `doc_id`. Null and empty texts pass through,
unless the classifier rejects them, and produce no token ids. Empty input yields empty output.
Extra columns are passed through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from fleetmart.functions.text import is_blank
from fleetmart.llm.corpus import deduplicate_by_doc_id, read_table, tokenizer_path
from fleetmart.llm.decontamination import find_leaks
from fleetmart.llm.jaccard_join import cluster_by_jaccard
from fleetmart.llm.line_dedup import dedup_lines
from fleetmart.llm.pieces import PieceCodec
from fleetmart.llm.queries import HOLDOUT_FILTER, PIECE_MODEL
from fleetmart.llm.toxicity import classify_toxicity
from fleetmart.sources.scratch import materialize, workspace


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on `doc_id`, using a shuffle hash join to avoid sorting the document texts."""
    return docs.join(
        excluded_docs.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti"
    ).to(docs.schema)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    docs = deduplicate_by_doc_id(docs)
    labels = read_table(spark, sf_dir, "labels").filter(f"NOT {HOLDOUT_FILTER}")
    return _exclude_docs(docs, classify_toxicity(docs, labels).filter("rejected"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines, drop documents left blank, and recompute `n_chars` if present."""
    deduplicated = dedup_lines(
        docs.select("doc_id", "text", struct("*").alias("given"))
    )
    remaining = deduplicated.filter(
        f"size(removed_lines) = 0 OR NOT {is_blank('text')}"
    )
    row = col("given").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return remaining.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    docs = deduplicate_by_doc_id(docs)
    return _exclude_docs(
        docs, cluster_by_jaccard(docs).filter("component_id <> doc_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item."""
    docs = deduplicate_by_doc_id(docs)
    return _exclude_docs(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite `piece_ids` (SentencePiece token ids) and `n_pieces` (token count)."""
    encoded = PieceCodec(tokenizer_path(PIECE_MODEL)).with_ids(
        deduplicate_by_doc_id(docs), "piece_ids"
    )
    return encoded.withColumn("n_pieces", size("piece_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, encode) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in filters:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(encode(spark, docs, sf_dir))
