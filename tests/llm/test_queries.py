"""Tests for the built-in queries and the corpus pipeline against the standard tables."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from policymill.llm import queries, queries_sql
from policymill.llm.importance import select_by_example
from policymill.plans.dataset import load
from policymill.sources.scratch import stage
from tests.llm.plain import (
    EDGE_CASE_DOCS,
    ReferencePPMModel,
    compute_jaccard_components,
    lower,
    read_rows,
    split_words,
)
from tests.support import assert_same_table, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def texts(corpus_dir) -> dict[int, str]:
    return dict(read_rows(corpus_dir, "documents", "doc_id", "text"))


def find_contaminated_doc_ids(corpus_dir: str, texts: dict[int, str]) -> set[int]:
    def normalize(text: str | None) -> str:
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    items = [
        normalize(text)
        for (text,) in read_rows(corpus_dir, "benchmark", "text")
        if text
    ]
    return {
        doc_id
        for doc_id, text in zip(texts, map(normalize, texts.values()))
        if any(item in text for item in items)
    }


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    "name", ["url_verdicts", "nearest_embeddings", "archived_pages"]
)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    expected = run_sql(getattr(queries_sql, name.upper()), corpus_dir)
    assert_same_table(getattr(queries, name)(spark, corpus_dir), expected)


def test_sampled_pieces_decode_with_sentencepiece(spark, corpus_dir, texts):
    model = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    rows = collect_sorted_rows(queries.sampled_pieces(spark, corpus_dir))
    assert {
        doc_id: None if ids is None else model.decode(ids) for doc_id, ids, *_ in rows
    } == texts


def test_quality_selection_on_held_out_labels(spark, corpus_dir, texts):
    examples_df = queries.quality_examples(spark, corpus_dir)
    selection_df = select_by_example(
        load(spark, corpus_dir, "documents"), examples_df.where("doc_id % 3 != 0")
    )
    held_out_df = selection_df.dropna().join(
        load(spark, corpus_dir, "labels").where("doc_id % 3 = 0 and toxic = 0"),
        "doc_id",
    )
    selection_rates = dict(
        collect_sorted_rows(
            held_out_df.selectExpr("quality", "double(selected) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert selection_rates[1] >= 0.98 and selection_rates[0] <= 0.15
    assert queries.quality_selection(spark, corpus_dir).count() == len(texts)


def test_quality_selection_on_held_out_toxic_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    train_filter = "doc_id % 3 != 0"
    quality_df = queries.quality_examples(spark, data_dir)
    toxic_df = queries.toxic_examples(spark, data_dir)
    selection_df = select_by_example(
        load(spark, data_dir, "documents"),
        quality_df.where(train_filter),
        avoided=toxic_df.where(train_filter),
    )
    held_out_df = selection_df.join(
        load(spark, data_dir, "labels").where(f"not {train_filter} and quality = 1"),
        "doc_id",
    )
    selection_rates = dict(
        collect_sorted_rows(
            held_out_df.selectExpr("toxic", "double(selected) AS kept")
            .groupBy("toxic")
            .avg("kept")
        )
    )
    assert selection_rates[0] >= 0.99 and selection_rates[1] <= 0.25


def test_language_model_scores(spark, corpus_dir, texts):
    training_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    counts = Counter(
        token
        for text in training_texts.values()
        for token in [*split_words(text), None]
    )
    total_tokens = counts.total()
    reference_model = ReferencePPMModel(
        [lower(text) for text in training_texts.values()], 4
    )
    rows = collect_sorted_rows(queries.language_model_scores(spark, corpus_dir))
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, _ in rows:
        token_freqs = [counts[token] for token in [*split_words(texts[doc_id]), None]]
        assert (held_out, train_tokens) == (doc_id not in training_texts, total_tokens)
        assert (n_tokens, n_known) == (len(token_freqs), sum(map(bool, token_freqs)))
        probabilities = [
            (count + 1) / (total_tokens + len(counts) + 1) for count in token_freqs
        ]
        assert base_score == pytest.approx(
            sum(map(math.log10, probabilities)), rel=1e-10
        )
        assert not held_out or score == pytest.approx(
            reference_model.score(lower(texts[doc_id])), rel=1e-10
        )


def test_shingle_components(spark, corpus_dir, texts):
    assert Counter(
        collect_sorted_rows(queries.shingle_components(spark, corpus_dir))
    ) == compute_jaccard_components(list(texts.items()), 4, 85)


def test_benchmark_leaks(spark, corpus_dir, texts):
    flags = dict(
        collect_sorted_rows(
            queries.benchmark_leaks(spark, corpus_dir).select("doc_id", "contaminated")
        )
    )
    contaminated_ids = find_contaminated_doc_ids(corpus_dir, texts)
    assert contaminated_ids and flags == {
        doc_id: doc_id in contaminated_ids for doc_id in texts
    }


def test_secret_findings(spark, corpus_dir, texts):
    rows = collect_sorted_rows(queries.secret_findings(spark, corpus_dir))
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, *counts, digest, all_spans in rows:
        spans = base_spans(texts[doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert counts == [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(all_spans.split(","))


def test_assignment_span_starts_at_key_name(spark, table, tmp_path):
    # These are fake test credentials.
    rows = [
        (1, f'😀é Token = "{"0a" * 12}"'),
        (2, "API_KEY:short passwd':'sixsix"),
        (3, None),
    ]
    table(rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = {
        (1, 1, 0, 1): "assign:3:36,hex:12:36",
        (2, 1, 0, 0): "assign:14:29",
        (3, 0, 0, 0): "",
    }
    assert collect_sorted_rows(queries.secret_findings(spark, str(tmp_path))) == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for counts, spans in expected.items()
    ]


def compute_stage_results(spark, docs_df, corpus_dir) -> list:
    results = [docs_df]
    for _, stage_fn in corpus_pipeline.STAGES:
        results.append(stage(stage_fn(spark, results[-1], corpus_dir)))
    assert all(result_df.dtypes == docs_df.dtypes for result_df in results[:-1])
    return results[1:]


def test_each_pipeline_stage_produces_expected_output(spark, corpus_dir, texts):
    *filtered_dfs, tokens_df = compute_stage_results(
        spark, load(spark, corpus_dir, "documents"), corpus_dir
    )
    quality_filtered, deduplicated, decontaminated, redacted = (
        dict(collect_sorted_rows(df.select("doc_id", "text"))) for df in filtered_dfs
    )
    assert 0.7 * len(texts) < len(quality_filtered) < 0.95 * len(texts)
    assert (
        set(deduplicated)
        == {
            component_id
            for _, _, component_id, _ in compute_jaccard_components(
                list(quality_filtered.items()), 5, 80
            )
        }
        != set(quality_filtered)
    )
    assert (
        set(decontaminated)
        == set(deduplicated) - find_contaminated_doc_ids(corpus_dir, deduplicated)
        != set(deduplicated)
    )
    assert {
        doc_id
        for doc_id in decontaminated
        if redacted[doc_id] != decontaminated[doc_id]
    } == {doc_id for doc_id, text in decontaminated.items() if base_spans(text)}
    assert (
        not any(map(base_spans, redacted.values()))
        and filtered_dfs[-1].where("n_chars != length(text)").isEmpty()
    )
    assert collect_sorted_rows(tokens_df.select("doc_id", "lossless")) == [
        (doc_id, True) for doc_id in redacted
    ]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir)
    ) == collect_sorted_rows(tokens_df)


def test_pipeline_handles_edge_case_rows_and_empty_input(spark, table, corpus_dir):
    docs_df = table([*EDGE_CASE_DOCS, (9006, " ".join(map(str, range(300_000))))])
    assert [
        result_df.count()
        for result_df in compute_stage_results(spark, docs_df, corpus_dir)
    ] == [6, 5, 5, 5, 5]
    assert [
        stage_fn(spark, docs_df, corpus_dir).count()
        for _, stage_fn in corpus_pipeline.STAGES[2:]
    ] == [10, 10, 10]
    assert [
        result_df.count()
        for result_df in compute_stage_results(spark, table([]), corpus_dir)
    ] == [0] * 5
