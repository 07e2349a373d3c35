import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_equal_unordered,
    make_documents_df,
    generate_text,
    read_table_rows,
    split_into_words,
)
from wardlab.llm.license_scan import (
    MAX_GAP_WORDS,
    MIN_COVERAGE,
    LicenseScanner,
    _find_best_chains,
    scan_licenses,
)
from wardlab.llm.license_templates import NAMES, NOTICES, TEMPLATES
from wardlab.llm.suffix_automaton import SuffixAutomaton

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
SCANNER = LicenseScanner(TEMPLATES, MIN_COVERAGE)


def find_phrase_positions(text):
    words = split_into_words(text)
    candidates = (
        (pos, PHRASES.get(" ".join(words[pos : pos + size])))
        for pos in range(len(words))
        for size in (3, 4)
    )
    return sorted({(start, label) for start, label in candidates if label})


def find_notices(text):
    findings = SCANNER.scan(pa.array([text])).field("findings")[0].as_py()
    return [
        (finding["label"], finding["start"], finding["end"], finding["coverage"])
        for finding in findings
        if not finding["is_phrase"]
    ]


@pytest.mark.parametrize("seed", range(20))
def test_maximal_matches_against_brute_force(seed):
    rng = random.Random(seed)
    sequences = [rng.choices(range(3), k=rng.randint(1, 25)) for _ in range(4)]
    text = rng.choices(range(4), k=80)
    expected = []
    for sequence_id, sequence in enumerate(sequences):
        for text_start in range(len(text)):
            for sequence_start in range(len(sequence)):
                length = [
                    *(
                        a == b
                        for a, b in zip(text[text_start:], sequence[sequence_start:])
                    ),
                    False,
                ].index(False)
                if length >= 2 and not (
                    text_start
                    and sequence_start
                    and text[text_start - 1] == sequence[sequence_start - 1]
                ):
                    expected.append((sequence_id, text_start, sequence_start, length))
    automaton = SuffixAutomaton(sequences)
    assert sorted(automaton.maximal_matches(text, 2)) == expected
    assert len(automaton.moves) <= 2 * sum(map(len, sequences))


@pytest.mark.parametrize(
    "notice", NOTICES + NAMES[::5], ids=lambda notice: notice.label
)
def test_distinguishes_similar_license_notices(notice):
    n_words = len(split_into_words(notice.text))
    expected = [
        (notice.label, start, start + n_words, 1.0) for start in (7, 7 + n_words)
    ]
    assert (
        find_notices(
            f"{generate_text(0, 7)} {notice.text}\n{notice.text.upper()} {generate_text(1, 7)}"
        )
        == expected
    )


def test_chaining_tolerates_edits_but_not_large_gaps_or_reordering():
    words = split_into_words(NOTICES[0].text)
    edited = [*words[:20], "or", "firmware", *words[20:40], "give", *words[42:]]
    n_deleted, n_inserted = 2, 3
    assert find_notices(" ".join(edited)) == [
        ("mit", 0, len(edited), (len(words) - n_deleted - n_inserted) / len(words))
    ]
    assert (
        find_notices(" ".join([*words[:35], generate_text(0, 50), *words[35:]])) == []
    )
    assert find_notices(" ".join(words[35:] + words[:35])) == []


@pytest.mark.parametrize(
    "text, labels",
    [
        (
            "licensed under a Creative Commons Attribution 4.0 International License",
            ["cc-by"],
        ),
        (
            "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
            ["cc-by-sa"],
        ),
        (
            "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
            ["cc-by-nd"],
        ),
        (
            "licensed under a Creative Commons Attribution-Non-Commercial 4.0 International License",
            ["cc-by-nc"],
        ),
        (
            "a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License",
            ["cc-by-nc-nd"],
        ),
        (
            "licensed under a Creative Commons Attribution-Unheard-Of 4.0 International License",
            [],
        ),
        ("licensed under the GNU General Public License", ["gpl"]),
        ("licensed under the GNU Affero General Public License", ["agpl"]),
        ("licensed under the GNU Lesser General Public License", ["lgpl"]),
        ("// SPDX-License-Identifier: AGPL-3.0-or-later", ["agpl"]),
        ("# SPDX-License-Identifier: Apache-2.0", ["apache-2"]),
        ("SPDX-License-Identifier: CC-BY-ND-4.0", ["cc-by-nd"]),
        ("SPDX-License-Identifier: BUSL-1.1", []),
    ],
)
def test_labels_known_license_names_and_ignores_unknown_names(text, labels):
    assert [label for label, *_ in find_notices(text)] == labels


@pytest.mark.parametrize("seed", range(20))
def test_chaining_against_brute_force(seed):
    rng = random.Random(seed)
    matches = sorted(
        {(rng.randrange(40), rng.randrange(24), rng.randint(3, 7)) for _ in range(10)}
    )

    def score_chain(chain):
        covered = set(range(chain[0][0], chain[0][0] + chain[0][2]))
        for (start, template_start, size), (
            next_start,
            next_template_start,
            next_size,
        ) in pairwise(chain):
            aligned_positions = zip(
                range(next_start, next_start + next_size),
                range(next_template_start, next_template_start + next_size),
            )
            newly_covered = {
                pos
                for pos, template_pos in aligned_positions
                if pos >= start + size and template_pos >= template_start + size
            }
            if (
                not newly_covered
                or max(next_start - start, next_template_start - template_start) - size
                > MAX_GAP_WORDS
            ):
                return -1
            covered |= newly_covered
        return len(covered) - len(set(range(min(covered), max(covered))) - covered)

    for i, chain in enumerate(_find_best_chains(matches, template_size=30)):
        candidates = [
            (*prefix, matches[i])
            for n in range(i + 1)
            for prefix in combinations(matches[:i], n)
        ]
        assert (chain.worth, chain.start) == max(
            (score_chain(candidate), candidate[0][0]) for candidate in candidates
        )


def test_phrases_against_brute_force(spark, small_dir):
    edge_cases = [
        "CC-BY-NC cc by nc",
        "under the",
        "MIT License",
        NOTICES[1].text,
        "apache license version 20 écc by nc",
    ]
    rows = [*read_table_rows(small_dir), *EDGE_CASE_ROWS, *enumerate(edge_cases, 5000)]
    phrase_positions = expr(
        "transform(filter(findings, one -> one.is_phrase), one -> struct(one.start, one.label))"
    )
    actual_df = scan_licenses(make_documents_df(spark, rows)).select(
        "doc_id", "n_words", phrase_positions
    )
    assert_rows_equal_unordered(
        actual_df,
        [
            (doc_id, len(split_into_words(text)), find_phrase_positions(text))
            for doc_id, text in rows
        ],
    )


def test_phrases_do_not_span_document_boundaries():
    result = LicenseScanner(TEMPLATES, MIN_COVERAGE).scan(
        pa.array(["under the", "", "MIT License"])
    )
    assert result.field("findings").to_pylist() == [[], [], []]


def test_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
