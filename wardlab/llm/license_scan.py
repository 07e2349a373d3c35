"""Detect licence notices, including edited ones, with a word-level suffix automaton built from all templates.

A text is streamed through the automaton, whose matching statistics give its maximal matches with every template.
Matches that follow each other in both the text and a template are chained, and a chain that covers enough of its
template is reported.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from wardlab.llm.blocks import (
    BroadcastValue,
    to_struct_array,
    make_text_udf,
    find_true_runs,
)
from wardlab.llm.documents import text_or_empty
from wardlab.llm.license_templates import TEMPLATES, Template
from wardlab.llm.suffix_automaton import SuffixAutomaton
from wardlab.llm.text import Words

MIN_MATCH_WORDS = 3
MAX_GAP_WORDS = 10
MIN_COVERAGE = 0.75

_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64()}
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "is_phrase": pa.bool_(),
            **_SPAN_FIELDS,
            "coverage": pa.float64(),
        }
    )
)


class Finding(NamedTuple):
    label: str
    is_phrase: bool
    start: int
    end: int
    coverage: float


class _MatchChain(NamedTuple):
    """A chain of matches. `worth` is its score: the matched template words minus the words inserted between them."""

    worth: int
    start: int
    end: int
    template_end: int


def _find_best_chains(
    matches: list[tuple[int, int, int]], template_size: int
) -> Iterator[_MatchChain]:
    """Yield the highest-scoring chain that ends at each match `(start, template_start, length)`."""
    active_chains: list[_MatchChain] = []
    for start, template_start, length in sorted(matches):
        active_chains = [
            chain for chain in active_chains if start - chain.end <= MAX_GAP_WORDS
        ]
        candidates = [(length, start)]
        for chain in active_chains:
            overlap = max(chain.end - start, chain.template_end - template_start, 0)
            if (
                overlap < length
                and template_start - chain.template_end <= MAX_GAP_WORDS
            ):
                n_inserted = start + overlap - chain.end
                candidates.append(
                    (chain.worth + length - overlap - n_inserted, chain.start)
                )
        best = _MatchChain(*max(candidates), start + length, template_start + length)
        if best.template_end < template_size:
            active_chains.append(best)
        yield best


class LicenseScanner:
    """Matches texts against templates using a suffix automaton whose size is linear in the total template length."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        words = Words.of(
            pa.array([template.text for template in templates], pa.string())
        )
        if not len(templates) or words.counts.min() < MIN_MATCH_WORDS:
            raise ValueError(
                f"a scan needs templates, each of at least {MIN_MATCH_WORDS} words"
            )
        encoded = pc.dictionary_encode(words.values())
        tokens = np.asarray(encoded.indices, np.int64)
        self.templates = templates
        self.sizes = words.counts.tolist()
        self.min_coverage = min_coverage
        self.vocabulary = encoded.dictionary
        self.known_pairs = np.unique(tokens[:-1] << 32 | tokens[1:])
        self.automaton = SuffixAutomaton(
            [sequence.tolist() for sequence in np.split(tokens, words.offsets[1:-1])]
        )

    def _stretches(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield `(row, start, tokens)` for each run of template bigrams. Every match lies within one such run."""
        tokens = np.asarray(
            pc.index_in(words.values(), self.vocabulary).fill_null(-1), np.int64
        )
        bigrams = tokens[:-1] << 32 | tokens[1:]
        ends_known_bigram = np.zeros(len(tokens) + 1, bool)
        ends_known_bigram[1:-1][bigrams >= 0] = np.isin(
            bigrams[bigrams >= 0], self.known_pairs
        )
        ends_known_bigram[words.offsets] = False
        run_starts, ends = find_true_runs(ends_known_bigram)
        is_long_enough = ends - run_starts + 1 >= MIN_MATCH_WORDS
        starts = run_starts[is_long_enough] - 1
        ends = ends[is_long_enough]
        for row, start, end in zip(
            words.owners(starts).tolist(), starts.tolist(), ends.tolist()
        ):
            yield row, start - int(words.offsets[row]), tokens[start:end].tolist()

    def _findings(
        self, matches: dict[int, list[tuple[int, int, int]]]
    ) -> list[Finding]:
        """Return all exact phrase matches, plus the best non-overlapping name and notice matches.

        Overlaps are resolved greedily, ranking each chain by its score minus its shortfall from the template length.
        """
        findings = []
        candidates = []
        covered_positions = set()
        for template_index, template_matches in matches.items():
            template, size = self.templates[template_index], self.sizes[template_index]
            exact_chains = [
                _MatchChain(size, start, start + size, size)
                for start, _, length in template_matches
                if length == size
            ]
            if template.is_phrase:
                findings += [
                    Finding(template.label, True, chain.start, chain.end, 1.0)
                    for chain in exact_chains
                ]
                continue
            for chain in (
                exact_chains
                if template.is_name
                else _find_best_chains(template_matches, size)
            ):
                if (coverage := chain.worth / size) >= self.min_coverage:
                    finding = Finding(
                        template.label, False, chain.start, chain.end, coverage
                    )
                    candidates.append((size - 2 * chain.worth, finding))
        for _, candidate in sorted(candidates):
            if covered_positions.isdisjoint(range(candidate.start, candidate.end)):
                covered_positions.update(range(candidate.start, candidate.end))
                findings.append(candidate)
        return sorted(findings, key=lambda finding: (finding.start, finding))

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return `n_words` and `findings` for each text."""
        words = Words.of(texts)
        matches = [defaultdict(list) for _ in range(len(texts))]
        for row, offset, tokens in self._stretches(words):
            for (
                template_index,
                start,
                template_start,
                length,
            ) in self.automaton.maximal_matches(tokens, MIN_MATCH_WORDS):
                matches[row][template_index].append(
                    (offset + start, template_start, length)
                )
        return to_struct_array(
            n_words=words.counts,
            findings=pa.array([*map(self._findings, matches)], _FINDINGS_TYPE),
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan each document for licence phrases, names and notices.

    Returns one row per input row: `doc_id`, `n_words`, `findings` in text order, and their distinct sorted `labels`.

    A finding is `(label, is_phrase, start, end, coverage)`. `start` and `end` are zero-based word offsets, with `end`
    exclusive. `coverage` is the number of matched words minus inserted words, as a fraction of the template length.
    Every occurrence of a phrase is reported, as are exact name matches and notices that reach `min_coverage`. Ties
    between overlapping names or notices are broken alphabetically by label.

    A null or empty text has no words and no findings. Results depend only on the text, so ids may be null or
    duplicated. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    broadcast_scanner = BroadcastValue(
        docs.sparkSession, LicenseScanner(templates, min_coverage)
    )
    scan_udf = make_text_udf(
        lambda texts: broadcast_scanner.value.scan(texts),
        "n_words long, findings array<struct<label string, is_phrase boolean, start long, end long, coverage double>>",
    )
    scanned = docs.select("doc_id", scan_udf(text_or_empty()).alias("scanned")).select(
        "doc_id", "scanned.*"
    )
    return scanned.withColumn("labels", sort_array(array_distinct("findings.label")))
