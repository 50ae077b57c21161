"""Test the corpus pipeline with synthetic documents designed to exercise each stage."""

import random
import re
from functools import cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm.queries import WORD_TOKENIZER
from shelfcast.llm.secret_scan import PLACEHOLDER
from shelfcast.llm.tables import SCHEMAS, tokenizer_file
from shelfcast.sources.files import exists
from tests.llm.support import table, with_conflicting_columns, words
from tests.support import make_df


def generate_prose(folder, seed, n_sentences):
    """Generate text by sampling sentences from the English documents labelled as high quality."""
    high_quality_ids = {
        row["doc_id"] for row in table(folder, "labels") if row["quality"]
    }
    texts = [
        doc["text"]
        for doc in table(folder, "documents")
        if doc["doc_id"] in high_quality_ids and doc["lang"] == "en"
    ]
    sentences = re.findall(r"[A-Z][a-z, ]{20,}\.", " ".join(texts))
    sampled = random.Random(seed).choices(sentences, k=n_sentences)
    return "\n".join(map(" ".join, batched(sampled, 4)))


def test_pipeline_end_to_end_with_synthetic_documents(
    spark, larger_folder, tmp_path, monkeypatch
):
    rng = random.Random(11)
    prose, other_prose = (generate_prose(larger_folder, seed, 25) for seed in (1, 2))
    synthetic = {
        -6: prose,
        -5: prose.replace(" ", "  ", 3),
        -4: prose + " One more sentence.",
        -3: f"{other_prose} The password = made-up-for-the-test it is.",
        -2: " | ".join(words(rng, 80)),
        -1: None,
    }
    docs = pq.read_table(f"{larger_folder}/documents.parquet")
    extra_docs = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in synthetic.items()],
        docs.schema,
    )
    pq.write_table(pa.concat_tables([docs, extra_docs]), tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{larger_folder}/labels.parquet"), tmp_path / "labels.parquet"
    )

    stage_inputs = []

    def record_input_and_run(stage, session, df, folder):
        assert df.columns == docs.column_names
        stage_inputs.append(
            ({row.doc_id: row for row in df.collect()}, df.inputFiles()[0])
        )
        return stage(session, df, folder)

    stages = [
        (name, partial(record_input_and_run, stage))
        for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert [exists(spark, file) for _, file in stage_inputs] == [True] + [False] * 4
    stage_outputs = [rows for rows, _ in stage_inputs[1:]]
    assert [sorted(set(ids) & set(synthetic)) for ids in stage_outputs] == [
        [-6, -5, -4, -3],
        [-6, -4, -3],
        [-6, -3],
        [-6, -3],
    ]
    redacted = stage_outputs[3][-3]
    assert (redacted.text, redacted.n_chars) == (
        text := f"{other_prose} The password = {PLACEHOLDER} it is.",
        len(text),
    )
    assert (
        {piece.doc_id for piece in pieces}
        == stage_outputs[3].keys()
        == stage_outputs[2].keys()
    )
    (ids,) = [
        np.frombuffer(piece.ids, "<u4").tolist()
        for piece in pieces
        if piece.doc_id == -3
    ]
    assert ids == [
        *Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER)).encode(text).ids,
        0,
    ]


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality", [1, 1, 4, None]),
        ("exact_dedup", [1, 2, 4]),
        ("near_dedup", [1, 2, 3, 4]),
        ("secrets", [1, 1, 2, 3, 4, None]),
        ("packing", [1, 1, 2, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, larger_folder, monkeypatch, name, kept_ids
):
    monkeypatch.setattr(
        corpus_pipeline, "quality_model", cache(corpus_pipeline.quality_model)
    )
    prose, long_prose = (
        generate_prose(larger_folder, seed, count)
        for seed, count in ((1, 25), (2, 5000))
    )
    texts = [(1, prose), (1, prose), (2, None), (3, ""), (4, long_prose), (None, prose)]
    docs = with_conflicting_columns(
        make_df(
            spark, [(*row, None, None, None) for row in texts], SCHEMAS["documents"]
        )
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, docs, larger_folder)
    if name == "packing":
        assert (
            sorted((row.doc_id for row in result.where("piece = 0").collect()), key=str)
            == kept_ids
        )
    else:
        assert result.dtypes == docs.dtypes
        assert sorted((row[:2] for row in result.collect()), key=str) == [
            (doc_id, dict(texts)[doc_id]) for doc_id in kept_ids
        ]
    assert stage(spark, docs.limit(0), larger_folder).collect() == []
