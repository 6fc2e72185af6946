"""Queries that run the corpus operators with production parameters on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.frames import aggregate, project
from fleetmart.llm.corpus import deduplicate_by_doc_id, read_table, tokenizer_path
from fleetmart.llm.decontamination import find_leaks
from fleetmart.llm.jaccard_join import cluster_by_jaccard
from fleetmart.llm.line_dedup import dedup_lines
from fleetmart.llm.pieces import PieceCodec
from fleetmart.llm.repeats import remove_repeated_spans
from fleetmart.llm.sharding import assign_shards
from fleetmart.llm.token_store import read_tokens, write_tokens
from fleetmart.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from fleetmart.llm.url_filter import Rule, classify_urls
from fleetmart.sources.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
NUM_SHARDS = 40
HOLDOUT_FILTER = "crc32(string(doc_id)) % 3 = 1"
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at both the default and the per-language threshold.

    Labels for a third of the documents are held out so that both classifications can be evaluated on them.
    """
    train_labels = read_table(spark, data_dir, "labels").filter(f"NOT {HOLDOUT_FILTER}")
    classified = classify_toxicity(
        read_table(spark, data_dir, "documents"), train_labels
    )
    predicted_expr = f"int(score >= {DEFAULT_THRESHOLD}D) AS predicted"
    return classified.selectExpr(
        "doc_id",
        f"{HOLDOUT_FILTER} AS held_out",
        "score",
        predicted_expr,
        "threshold",
        "rejected",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    encoded_col = PieceCodec(tokenizer_path(PIECE_MODEL)).encode_checked("text")
    encoded_docs = read_table(spark, data_dir, "documents").withColumn(
        "pieces", encoded_col
    )
    return project(
        encoded_docs,
        "doc_id",
        "pieces.round_trips",
        piece_ids="pieces.ids",
        n_pieces="size(pieces.ids)",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 100+ bytes and return per-document counts and a digest of the remaining bytes."""
    return project(
        remove_repeated_spans(read_table(spark, data_dir, "documents")),
        "doc_id",
        "n_bytes",
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum coverage."""
    docs = deduplicate_by_doc_id(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leaks_by_doc = aggregate(
        leaks,
        ["doc_id"],
        items="sort_array(collect_list(item_id))",
        most="max(coverage)",
    )
    return project(
        docs.join(leaks_by_doc, "doc_id", "left"),
        "doc_id",
        contaminated="most IS NOT NULL",
        item_ids="coalesce(items, array())",
        coverage="coalesce(most, 0)",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by bytes. Assignments are not guaranteed to be stable if a shard is added."""
    assignments = assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    return project(
        assignments,
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        grown_shard="int(NULL)",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the deciding rule or score."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report the removed line numbers."""
    docs = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return project(
        docs, "doc_id", "text", "removed_lines", n_removed="size(removed_lines)"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read it back and report each document's offset and checksum."""
    store_path = f"{create_scratch_folder(spark, 'tokens')}/store"
    write_tokens(
        read_table(spark, data_dir, "documents"),
        store_path,
        tokenizer_path(BYTE_TOKENIZER),
    )
    return project(
        read_tokens(spark, store_path, packed=True),
        "doc_id",
        "start",
        "n_tokens",
        ids_crc32="crc32(ids)",
    )
