"""Test secret scanning. All credentials in this file are fake."""

import re
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from wardlab.llm import queries
from wardlab.llm.crf import LinearChainCRF, _forward_backward, viterbi
from wardlab.llm.secret_examples import ExampleGenerator
from wardlab.llm.secret_scan import find_secrets, fit_tagger_to_corpus, scan_secrets

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def pattern_spans(text):
    spans = [
        ("assign", *match.span(2))
        for match in ASSIGNMENT.finditer(text)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def path_score(path, scores, transitions):
    return (
        scores[np.arange(len(path)), path].sum()
        + transitions[(0, *path), (*path, 0)].sum()
    )


@pytest.fixture(scope="module")
def tagger(spark, small_dir):
    return fit_tagger_to_corpus(
        make_documents_df(spark, [*read_table_rows(small_dir), *EDGE_CASE_ROWS])
    )


def test_viterbi_and_forward_backward_against_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([5, 1, 3])
    scores = rng.normal(size=(9, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for sequence_scores, sequence_marginals in zip(
        np.split(scores, [5, 6]), np.split(marginals, [5, 6])
    ):
        paths = list(product(range(3), repeat=len(sequence_scores)))
        weights = np.exp(
            [path_score(path, sequence_scores, transitions) for path in paths]
        )
        assert tuple(viterbi(sequence_scores, transitions)) == paths[weights.argmax()]
        for path, probability in zip(paths, weights / weights.sum()):
            sequence_marginals[np.arange(len(path)), path] += probability
            np.add.at(transition_counts, ((0, *path), (*path, 0)), probability)
    for actual, expected in zip(
        _forward_backward(scores, lengths, transitions), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize("seed", range(10))
def test_token_pruning_preserves_viterbi_path(seed):
    rng = np.random.default_rng(seed)
    model = LinearChainCRF(rng.normal(-4, 4, (600, 2)), rng.normal(0, 2, (3, 3)))
    is_token = np.arange(600) % 50 < 49
    tags = model.tag([np.arange(600)], is_token)
    for start in range(0, 600, 50):
        scores = np.insert(model.weights[start : start + 49], 0, 0, axis=1)
        assert tags[start : start + 49].tolist() == viterbi(scores, model.transitions)


def test_precision_and_recall_on_held_out_examples(tagger):
    generator = ExampleGenerator(seed=99)
    examples = [generator.around(generate_text(seed, 40)) for seed in range(1000)]
    spans_by_doc = find_secrets(pa.array([text for text, _ in examples]), tagger)
    expected = {
        (doc_index, *span)
        for doc_index, (_, spans) in enumerate(examples)
        for span in spans
    }
    detected = {
        (doc_index, start, end): kind
        for doc_index, spans in enumerate(spans_by_doc)
        for kind, start, end in spans
    }
    tagged = {span for span, kind in detected.items() if kind == "tagged"}
    assert len(expected & detected.keys()) >= 0.9 * len(expected) and len(
        tagged & expected
    ) >= max(0.9 * len(tagged), 300)


def test_tagger_detects_secrets_missed_by_regex_with_few_false_positives(
    tagger, medium_dir
):
    secret = "q8Zr2LmX0vTn5WbK7dYc1HsP"
    texts = [
        f"Größe 😀 curl -H Authorization: Bearer {secret} to log in",
        f"note that the password is {secret} for now",
    ]
    for text, spans in zip(texts, find_secrets(pa.array(texts), tagger)):
        assert [(kind, text[start:end]) for kind, start, end in spans] == [
            ("tagged", secret)
        ]
    corpus_spans = find_secrets(
        pa.array([text for _, text in read_table_rows(medium_dir)]), tagger
    )
    assert sum(kind == "tagged" for spans in corpus_spans for kind, _, _ in spans) <= 2


def test_tagger_has_low_false_positive_rate_on_source_code(tagger):
    sources = [
        path.read_text("utf-8")
        for path in sorted(Path(re.__file__).parents[1].glob("*.py"))
    ]
    spans_by_file = find_secrets(pa.array(sources), tagger)
    n_lines = "".join(sources).count("\n")
    n_tagged = sum(kind == "tagged" for spans in spans_by_file for kind, _, _ in spans)
    assert n_lines > 100_000 and n_tagged <= n_lines / 5000


def test_scan_preserves_regex_spans(spark, small_dir, tagger):
    edge_cases = [
        "é😀 API_KEY' :  'abcdef0123456789ab' xAKIA01234567890123 AKIA0123456789012 toKen=abcdefghijkl",
        "token=secret=abcd password=short passwd:abcdefghijkl 0123456789abcde",
        "token=secret = abcdefghijklmnop",
    ]
    rows = [*read_table_rows(small_dir), *EDGE_CASE_ROWS, *enumerate(edge_cases, 5000)]
    actual = scan_secrets(make_documents_df(spark, rows), tagger).collect()
    regex_spans = [
        (row.doc_id, [tuple(span) for span in row.spans if span.kind != "tagged"])
        for row in actual
    ]
    assert sorted(regex_spans, key=str) == sorted(
        ((doc_id, pattern_spans(text or "")) for doc_id, text in rows), key=str
    )


def test_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        scan_secrets(docs_df, fit_tagger_to_corpus(docs_df, n_examples=50)).collect()
        == []
    )


def test_digest_covers_full_assignment_spans(spark, tmp_path):
    cases = [
        ("é😀 password=0123456789abcdef end", (1, 0, 1), "assign:3:28,hex:12:28"),
        ('my_API_KEY" : "AKIA01234567890123"', (1, 1, 0), "assign:3:33,access:15:33"),
        ("password = elevenchars", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(queries.secret_scan(spark, str(tmp_path)).collect())
    for row, (_, expected_counts, expected_spans) in zip(actual, cases, strict=True):
        assert row[1:5] == (
            *expected_counts,
            sha256(expected_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("tagged")
            )
            == expected_spans
        )
