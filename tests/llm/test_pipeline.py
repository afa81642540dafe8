import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm import packing
from skyledger.runtime import scratch
from tests.llm.corpus import make_documents, generate_text


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (i, generate_text(i, 80), "a" if i < 5 else "b" if i < 30 else None)
        for i in range(60)
    ]
    # The email address is synthetic.
    pii_row = (None, f"{generate_text(60, 80)} ann@example.org", "a")
    rows_to_drop = [
        (61, None),
        (62, "short"),
        (63, "spam " * 99),
        (64, clean_rows[0][1]),
        (65, clean_rows[1][1] + " more"),
        clean_rows[2],
    ]
    docs = make_documents(spark, [*clean_rows, pii_row, *rows_to_drop]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    expected_dtypes, rows_by_stage = docs.dtypes, {}
    with scratch(spark) as materialize:
        for name, stage in corpus_pipeline.STAGES:
            assert docs.dtypes == expected_dtypes
            docs = materialize(stage(spark, docs, ""))
            rows_by_stage[name] = docs.collect()

    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in rows_by_stage.items()
    }
    assert id_counts["quality_rules"] == Counter([*range(60), None, 64, 65, 2])
    assert (
        id_counts["near_duplicates"]
        == id_counts["personal_data"]
        == Counter([*range(60), None])
    )
    assert {row[:3] for row in rows_by_stage["personal_data"]} == {
        *clean_rows,
        (None, f"{generate_text(60, 80)} [EMAIL]", "a"),
    }
    assert all(row.n_chars == len(row.text) for row in rows_by_stage["mixing"])
    assert Counter(row.source for row in rows_by_stage["mixing"]) == {
        "a": 18,
        "b": 29,
        None: 14,
    }
    assert id_counts["packing"] == id_counts["mixing"]


def test_packing_preserves_document_tokens(spark):
    texts = {1: generate_text(1, 900), 2: generate_text(2, 60)}
    packed_df = corpus_pipeline.pack_sequences(
        spark, make_documents(spark, texts.items()), ""
    )
    pieces = sorted(packed_df.collect())
    tokenizer = Tokenizer.from_file(str(packing.default_tokenizer_file()))
    for doc_id, text in texts.items():
        token_bytes = b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id)
        assert np.frombuffer(token_bytes, "<u4").tolist() == [
            *tokenizer.encode(text).ids,
            packing.END_ID,
        ]
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
