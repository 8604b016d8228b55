from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfline.llm import jobs
from shelfline.llm.__main__ import main
from shelfline.session import create_local_dataframe, materialize
from tests.llm.corpora import (
    collect_multiset,
    replace_words,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    table,
)

ITEM = generate_prose(500, 30)


def write_corpus(spark, path, rows):
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    benchmark = create_local_dataframe(spark, [(0, ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def compute_fold_mask(doc_ids, num_folds):
    return [zlib.crc32(str(doc_id).encode()) % num_folds == 1 for doc_id in doc_ids]


def test_each_pipeline_stage_outputs_expected_documents(spark, tmp_path):
    texts = [generate_prose(seed, 200) for seed in range(40)]
    texts += [
        "too short",
        generate_prose(41).upper(),
        texts[0],
        replace_words(texts[1], 1, 0),
    ]
    texts += [f"{generate_prose(44)} {ITEM}"]
    corpus_dir = write_corpus(spark, tmp_path, make_document_rows(texts))
    docs, ids_by_stage = jobs.read_table(spark, corpus_dir), {}
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, corpus_dir))
        ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())

    assert ids_by_stage["quality_rules"] == [*range(40), 42, 43, 44]
    assert ids_by_stage["near_duplicates"] == [*range(40), 44]
    assert ids_by_stage["decontamination"] == [*range(40)]
    assert Counter(doc_id % 4 for doc_id in ids_by_stage["source_mix"]) == {
        0: 6,
        1: 11,
        2: 17,
        3: 6,
    }
    assert ids_by_stage["token_ids"] == ids_by_stage["source_mix"]


@pytest.mark.parametrize(
    ("rows", "ids"), [(make_edge_case_rows(), {-(2**63), 9005, 9008}), ([], set())]
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows, ids):
    tokens = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert {row.doc_id for row in tokens.select("doc_id").collect()} == ids


def test_reports_have_one_row_per_document(spark, tmp_path):
    # The email address is synthetic.
    corpus_dir = write_corpus(
        spark, tmp_path, make_document_rows([ITEM, None, "a@b.example", f"é{ITEM}"])
    )
    assert collect_multiset(
        jobs.benchmark_contamination(spark, corpus_dir), "doc_id", "contaminated"
    ) == Counter([(0, True), (1, False), (2, False), (3, True)])
    empty_digest = hashlib.sha256().hexdigest()
    email_digest = hashlib.sha256(b"email:0:11").hexdigest()
    assert collect_multiset(jobs.personal_data_spans(spark, corpus_dir)) == Counter(
        [
            (2, 1, 0, 0, 0, email_digest, "email:0:11"),
            *((n, 0, 0, 0, 0, empty_digest, "") for n in (0, 1, 3)),
        ]
    )
    item_size = len(ITEM.encode())
    removal_report = collect_multiset(jobs.repeated_passage_removal(spark, corpus_dir))
    assert removal_report.total() == 4 and (1, 0, 0, 0, empty_digest) in removal_report
    assert (
        3,
        item_size + 2,
        item_size,
        1,
        hashlib.sha256("é".encode()).hexdigest(),
    ) in removal_report


def test_cli_writes_verdicts_with_deciding_rule(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, make_document_rows([generate_prose(0), "short", None, "LOUD"])
    )
    main(
        [
            "quality_rule_verdicts",
            "--source",
            corpus_dir,
            "--output",
            f"{corpus_dir}/verdicts",
        ]
    )
    verdicts = spark.read.parquet(f"{corpus_dir}/verdicts").orderBy("doc_id")
    assert verdicts.select("kept", "deciding_rule", "saved_without_rule").collect() == [
        (True, None, None),
        (False, "too_short", 2),
        (False, "too_short", 2),
        (False, None, None),
    ]


def test_quality_scores_predict_held_out_labels(spark, larger_sample_dir):
    scores = jobs.quality_scores(spark, larger_sample_dir).toPandas()
    assert scores.held_out.tolist() == compute_fold_mask(scores.doc_id, 3)
    eval_df = scores[scores.held_out].merge(
        pd.read_parquet(f"{larger_sample_dir}/labels.parquet")
    )
    assert (eval_df.predicted == eval_df.quality).groupby(
        eval_df.quality
    ).mean().min() > 0.9


def test_token_checksums_match_full_text_tokenization(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    expected, offset = Counter(), 0
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    for doc in docs.sort_values("doc_id").itertuples():
        token_ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected[
            doc.doc_id, offset, len(token_ids), zlib.crc32(token_ids.tobytes())
        ] += 1
        offset += len(token_ids)
    assert collect_multiset(jobs.token_checksums(spark, sample_dir)) == expected


def test_language_model_training_excludes_held_out_fold(spark, sample_dir):
    scores = jobs.language_model_scores(spark, sample_dir).toPandas()
    train_scores = scores[~scores.held_out]
    held_out_scores = scores[scores.held_out]
    assert scores.held_out.tolist() == compute_fold_mask(scores.doc_id, 5)
    assert (
        set(scores.train_tokens)
        == {train_scores.n_tokens.sum()}
        == {train_scores.n_known.sum()}
    )
    assert held_out_scores.n_known.sum() < held_out_scores.n_tokens.sum()
    assert (
        train_scores.bits_per_byte.median() < held_out_scores.bits_per_byte.median() < 4
    )
