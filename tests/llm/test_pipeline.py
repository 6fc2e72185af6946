from random import Random

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fleetmart.llm.corpus import tokenizer_path
from fleetmart.llm.queries import PIECE_MODEL
from fleetmart.sources.scratch import materialize
from tests.comparing import index_by_key
from tests.llm.building import (
    DOCUMENTS_SCHEMA,
    make_df,
    generate_text,
    make_dirty_documents_df,
)
from tests.llm.test_decontamination import BENCHMARK_SCHEMA
from tests.llm.test_toxicity import LABELS_SCHEMA, generate_examples


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = Random(3)
    article = generate_text(rng, 200)
    question = generate_text(rng, 30)
    footer = generate_text(rng, 9)
    texts = {
        200: f"{article}\n{footer}",
        201: f"{article}\n{footer}",
        202: f"Own words\n{footer}",
        203: None,
        204: "",
    }
    texts |= {
        205: f"{article} {footer}".encode().upper().decode(),
        206: f"{generate_text(rng, 50)} {question}",
    }
    texts |= generate_examples(120) | {207: " ".join(f"w{n}" for n in range(40_000))}
    make_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)], LABELS_SCHEMA
    ).write.parquet(f"{tmp_path}/labels.parquet")
    make_df(spark, [(0, question)], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = make_dirty_documents_df(
        spark,
        texts,
        "rejected",
        "removed_lines",
        "given",
        "component_id",
        "coverage",
        "piece_ids",
    )
    docs_df = materialize(docs_df.selectExpr("bigint(length(text)) AS n_chars", "*"))

    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        filter_stages, [set(range(0, 120, 4)), {201}, {205}, {206}], strict=True
    ):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        remaining_ids -= dropped_ids
        assert (
            docs_df.dtypes == input_df.dtypes
            and index_by_key(docs_df, "doc_id").keys() == remaining_ids
        )

    actual = index_by_key(encode(spark, docs_df, str(tmp_path)), "doc_id")
    reference_tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == {
        doc_id: texts[doc_id] for doc_id in remaining_ids
    } | {202: "Own words"}
    assert actual[202]["n_chars"] == 9 and actual[202]["removed_lines"] == "other"
    assert all(
        row["piece_ids"] == reference_tokenizer.encode(row["text"] or "")
        for row in actual.values()
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for table_name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
    }.items():
        make_df(spark, [], schema).write.parquet(f"{tmp_path}/{table_name}.parquet")
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.collect() == [] and encoded_df.columns[-2:] == [
        "piece_ids",
        "n_pieces",
    ]
