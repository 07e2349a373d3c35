import math
import random
import re
import string
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_rows_equal_unordered,
    make_documents_df,
    generate_text,
)
from wardlab.llm.language_id import (
    MIN_PROFILE_COVERAGE,
    design_codewords,
    drop_unidentified,
    fit_language_model,
    flag_unknown_languages,
    identify_languages,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_language_text(language, seed, n_words=60):
    rng = random.Random(language)
    return generate_text(
        seed,
        n_words,
        ["".join(rng.choices(string.ascii_lowercase, k=2)) for _ in range(20)],
    )


def make_labelled_rows(languages):
    return [
        (seed, generate_language_text(language, seed), language)
        for language in languages
        for seed in range(20)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "v"), (2, "12", "v"), (3, "a", None)]
    return fit_language_model(
        make_documents_df(
            spark, [*make_labelled_rows("wxyz"), *invalid_rows], LABELLED_SCHEMA
        )
    )


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (5, 8), (12, 12), (60, 15)]
)
def test_codewords_meet_minimum_hamming_distance(n_languages, distance):
    codewords = design_codewords(n_languages)
    assert (
        min(
            (left != right).sum()
            for i, left in enumerate(codewords)
            for right in codewords[:i]
        )
        >= distance
    )
    assert (np.abs(codewords.sum(axis=0)) < n_languages).all()


def test_decoding_corrects_single_bit_error_and_downweights_unreliable_bits(model):
    assert model.languages == tuple("wxyz")
    for language_index, codeword in enumerate(model.codewords):
        assert (
            model.decode(3 * codeword * (1 - 2 * np.eye(7))).argmax(axis=1)
            == language_index
        ).all()
    corrupted_margins = model.codewords[:1] * np.array([-20, 1, 1, 1, 1, 1, 1])
    downweighted_model = replace(
        model, trust=model.trust * np.array([0.01, 1, 1, 1, 1, 1, 1])
    )
    assert (
        model.decode(corrupted_margins).argmax() != 0
        and downweighted_model.decode(corrupted_margins).argmax() == 0
    )


def plain_grams(text):
    normalized = b" %s " % b" ".join(
        re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    )
    ngrams = (
        normalized[start : start + size]
        for size in (2, 3, 4)
        for start in range(len(normalized) - size + 1)
    )
    return Counter(int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 14 for ngram in ngrams)


def test_predictions_match_reference_codeword_classifier(spark, model):
    texts_by_language = [
        [text for _, text, label in make_labelled_rows("wxyz") if label == language]
        for language in "wxyz"
    ]
    counts_by_language = [
        sum(map(plain_grams, texts), Counter()) for texts in texts_by_language
    ]
    codewords = design_codewords(4).tolist()
    freqs_by_language = [
        Counter({ngram: n / counts.total() for ngram, n in counts.items()})
        for counts in counts_by_language
    ]

    def log_likelihood(ngrams, bit, sign):
        class_freqs = [
            freqs
            for freqs, codeword in zip(freqs_by_language, codewords)
            if codeword[bit] == sign
        ]
        return sum(
            n
            * math.log(
                sum(freqs[ngram] for freqs in class_freqs) / len(class_freqs) + 1e-5
            )
            for ngram, n in ngrams.items()
        )

    def compute_margins(text):
        ngrams = plain_grams(text)
        log_odds = [
            log_likelihood(ngrams, bit, 1) - log_likelihood(ngrams, bit, -1)
            for bit in range(7)
        ]
        return np.array(log_odds) / math.sqrt(ngrams.total() + 1)

    correct_counts = [
        1 + sum(compute_margins(text) * codeword > 0 for text in texts)
        for texts, codeword in zip(texts_by_language, codewords)
    ]
    rows = list(
        enumerate(
            f"{generate_language_text(a, 1, 1).upper()}, {generate_language_text(b, 2, 1)}"
            for a in "wxyzq"
            for b in "wxyzq"
        )
    )
    for row in identify_languages(make_documents_df(spark, rows), model).collect():
        margins = compute_margins(rows[row.doc_id][1])
        likelihoods = [
            math.exp(-(n / n.mean() * np.log1p(np.exp(-margins * codeword))).sum())
            for n, codeword in zip(correct_counts, codewords)
        ]
        second_score, best_score = np.sort(likelihoods)[-2:] / sum(likelihoods)
        assert row[1:] == (
            "wxyz"[np.argmax(likelihoods)],
            pytest.approx(best_score, abs=1e-4),
            best_score - second_score < 0.25,
        )


def test_profile_coverage_matches_reference_counts(model):
    counts = sum(
        (plain_grams(text) for _, text, _ in make_labelled_rows("x")), Counter()
    )
    min_count = max(
        n
        for n in set(counts.values())
        if sum(m for m in counts.values() if m >= n) >= 0.9 * counts.total()
    )
    texts = [
        generate_language_text(language, "new", n_words)
        for language in "xyq"
        for n_words in (1, 50, 20_000)
    ]
    doc_ngrams = [plain_grams(text) for text in texts]
    expected = [
        (54 + sum(n for ngram, n in ngrams.items() if counts[ngram] >= min_count))
        / (60 + ngrams.total())
        for ngrams in doc_ngrams
    ]
    assert model.familiarity(
        pa.array(texts), pa.array(["x"] * len(texts))
    ) == pytest.approx(expected)


def test_flags_languages_absent_from_training_data(spark, model):
    rows = list(
        enumerate(
            generate_language_text(language, "new") for language in "wxyzabcdefgh"
        )
    )
    docs_df = make_documents_df(spark, rows)
    predictions = flag_unknown_languages(docs_df, model).collect()
    assert sorted(row.doc_id for row in predictions if row.foreign) == list(
        range(4, 12)
    )
    assert any(row.foreign and not row.ambiguous for row in predictions)
    assert_rows_equal_unordered(
        identify_languages(docs_df, model), [row[:4] for row in predictions]
    )
    filtered_df = drop_unidentified(
        docs_df, model, min_familiarity=MIN_PROFILE_COVERAGE
    )
    assert_rows_equal_unordered(
        filtered_df, [(*row, *CLASHING_COLUMNS) for row in rows[:4]]
    )


def test_profile_coverage_on_edge_cases(spark, model):
    predictions = flag_unknown_languages(
        make_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.familiarity <= 1 for row in predictions
    )
    assert [
        (row.familiarity, row.foreign) for row in predictions if row.lang_pred == "und"
    ] == [(0.0, False)] * 5
    assert flag_unknown_languages(make_documents_df(spark, []), model).collect() == []


def test_tie_resolves_to_first_language_and_is_ambiguous(spark, model):
    unweighted_model = replace(model, trust=np.ones_like(model.trust))
    (row,) = identify_languages(
        make_documents_df(spark, [(1, "日本")]), unweighted_model
    ).collect()
    assert row == (1, "w", pytest.approx(0.25), True)


def test_rejects_high_cardinality_labels(spark):
    with pytest.raises(ValueError, match="600 values"):
        fit_language_model(
            make_documents_df(
                spark,
                [(doc_id, "text", str(doc_id)) for doc_id in range(600)],
                LABELLED_SCHEMA,
            )
        )


def test_many_languages_on_held_out_texts(spark):
    languages = "abcdefghijkl"
    fitted_model = fit_language_model(
        make_documents_df(spark, make_labelled_rows(languages), LABELLED_SCHEMA),
        examples_per_language=10,
    )
    predictions = fitted_model.predict(
        pa.array(
            [generate_language_text(language, "unseen", 30) for language in languages]
        ),
        0.25,
    )
    assert predictions.field("lang_pred").to_pylist() == list(languages)


def test_predictions_on_edge_cases(spark, model):
    predictions = identify_languages(
        make_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert (
        set(undetermined) == {(doc_id, 0.0) for doc_id in (101, 102, 103, 104, None)}
        and len(undetermined) == 5
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_drops_unknown_scripts_and_texts_without_letters(spark, model):
    rows = [(1, generate_language_text("x", "new")), (2, "日本"), (3, "123"), (4, None)]
    assert_rows_equal_unordered(
        drop_unidentified(make_documents_df(spark, rows), model),
        [(*rows[0], *CLASHING_COLUMNS)],
    )


@pytest.mark.parametrize(
    ("languages", "expected"), [("", ("und", 0.0)), ("x", ("x", 1.0))]
)
def test_fewer_than_two_languages(spark, languages, expected):
    fitted_model = fit_language_model(
        make_documents_df(spark, make_labelled_rows(languages), LABELLED_SCHEMA)
    )
    docs_df = make_documents_df(spark, [(1, "text")])
    assert_rows_equal_unordered(
        identify_languages(docs_df, fitted_model), [(1, *expected, False)]
    )
    assert drop_unidentified(docs_df, fitted_model).count() == 1
    assert [
        row.foreign for row in flag_unknown_languages(docs_df, fitted_model).collect()
    ] == [False]
    assert (
        identify_languages(make_documents_df(spark, []), fitted_model).collect() == []
    )
