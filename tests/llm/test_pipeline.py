"""End-to-end tests for the corpus pipeline. The credential in the test documents is fake."""

import hashlib
import struct
from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from marketyard.llm.tokenizer import get_tokenizer_path
from marketyard.scratch import materialize
from tests.llm.corpora import documents, generate_text


def test_each_stage_processes_previous_output_and_preserves_clean_documents(
    spark, tmp_path
):
    fake_secret = hashlib.sha1(b"made up").hexdigest()
    texts = {n: generate_text(n) for n in range(40)} | {
        None: generate_text(99, 30_000),
        50: None,
        51: "",
        52: generate_text(52).replace(" ", "### "),
        60: generate_text(1),
        61: generate_text(2) + " The end.",
        70: f"{generate_text(70)}\n{generate_text(3)}\n{generate_text(71)}",
        71: f"{generate_text(4)}\n{generate_text(5)}",
        80: f'{generate_text(80)} token = "{fake_secret}" {generate_text(81)}',
    }
    expected_changes = [
        ([50, 51, 52], {}),
        ([60, 61], {}),
        ([71], {70: f"{generate_text(70)}\n{generate_text(71)}"}),
        ([], {80: texts[80].replace(fake_secret, "<SECRET>")}),
    ]
    docs = input_docs = documents(
        spark, [*texts.items(), (0, generate_text(0))], clashing=True
    )
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | updated_texts
        assert docs.dtypes == input_docs.dtypes
        actual = {
            (row.doc_id, row.text, row.n_chars, row.n_words) for row in docs.collect()
        }
        assert actual == {
            (doc_id, text, len(text), "n_words") for doc_id, text in texts.items()
        }

    token_ids_by_doc = defaultdict(list)
    for piece in (
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
        .orderBy("start")
        .collect()
    ):
        token_ids_by_doc[piece.doc_id] += struct.unpack(
            f"<{piece.length}I", piece.token_bytes
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == texts


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
