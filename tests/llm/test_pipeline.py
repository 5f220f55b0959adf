"""End-to-end tests for the corpus pipeline. The credential used here is fake."""

from collections import Counter

import numpy as np

import corpus_pipeline
from sproutline.llm.pieces import BpeTokenizer
from sproutline.storage import materialise
from tests.builders import make_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    sha256,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_produces_expected_output(spark):
    secret = sha256("made up")[:40]
    texts = {doc_id: generate_text(doc_id) for doc_id in range(14)}
    texts[1] = f'{generate_text(1, 117)} token = "{secret}"'
    texts |= {
        20: texts[0],
        21: texts[0] + " more",
        22: generate_text(22).upper(),
        None: texts[2],
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 30))
    rows = [
        (doc_id, text, None, "a" if doc_id in range(5) else None, None)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, SCHEMA, rows + rows[:2]),
        "kept",
        "size",
        "order",
        "redacted",
        "path",
    )

    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert not outputs or outputs[-1].dtypes == docs.dtypes
        outputs.append(materialise(stage(spark, outputs[-1] if outputs else docs, "")))
    filtered, deduplicated, redacted, mixed, tokenised = (
        output.collect() for output in outputs
    )
    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(14), 0, 1, 20, 21, None]
    )
    assert sorted(row.doc_id for row in deduplicated) == list(range(14))
    expected_texts = {
        doc_id: texts[doc_id].replace(secret, "[SECRET]") for doc_id in range(14)
    }
    assert {row.doc_id: row.text for row in redacted} == expected_texts
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert Counter(row.source for row in mixed) == {"a": 10, None: 4}
    tokenizer = BpeTokenizer()
    decoded = [tokenizer.decode(np.array(row.token_ids)) for row in tokenised]
    assert sorted(decoded) == sorted(expected_texts[row.doc_id] for row in mixed)
    assert all(row.round_trips for row in tokenised)


def test_handles_empty_input(spark, tmp_path):
    make_dataframe(spark, SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and "token_ids" in result.columns
