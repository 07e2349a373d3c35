"""Secret detection using three regex patterns, plus a conditional random field (CRF) for the formats they miss."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from wardlab.llm.blocks import BroadcastValue, make_text_udf
from wardlab.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF, fit_crf
from wardlab.llm.documents import text_or_empty
from wardlab.llm.secret_examples import Example, ExampleGenerator
from wardlab.llm.secret_features import N_FEATURES, Tokens

N_EXAMPLES = 1500
N_TEXTS = 100
MAX_TEXT_BYTES = 1 << 15

# Maps each kind to (regex that captures the secret in group 1, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]{16,})", 16),
}
TAGGED = "tagged"
KINDS = (*PATTERNS, TAGGED)

Span = tuple[str, int, int]

_RANDOM_LOOKING = re.compile("[A-Za-z][0-9]+[A-Za-z]")
_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def _find_pattern_matches(text: str, kind: str) -> Iterator[re.Match]:
    pattern, min_length = PATTERNS[kind]
    return (
        match
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    )


def _find_tagged_spans(
    texts: pa.Array, tagger: LinearChainCRF
) -> Iterator[tuple[int, int, int]]:
    """Return `(row, start, end)` for each secret the tagger finds, with offsets in code points."""
    tokens = Tokens.of(texts)
    tags = np.pad(
        tagger.tag(tokens.features, tokens.is_token), 1, constant_values=OUTSIDE
    )
    is_secret = tags[1:-1] != OUTSIDE
    continues_span = (tags[1:] == INSIDE) & (tags[:-1] != OUTSIDE)
    starts, ends = (
        tokens.starts[is_secret & ~continues_span[:-1]],
        tokens.ends[is_secret & ~continues_span[1:]],
    )
    rows = tokens.texts.owners(starts)
    continuation_bytes = np.flatnonzero(tokens.texts.data & 0xC0 == 0x80)
    starts, ends, offsets = (
        i - np.searchsorted(continuation_bytes, i)
        for i in (starts, ends, tokens.texts.starts[rows])
    )
    return zip(rows.tolist(), (starts - offsets).tolist(), (ends - offsets).tolist())


def find_secrets(
    texts: pa.Array, tagger: LinearChainCRF, whole_matches: bool = False
) -> list[list[Span]]:
    """Return the secret spans for each text in a batch. See `scan_secrets` for the span format."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    regex_spans = set()
    for kind, (pattern, _) in PATTERNS.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist():
            for match in _find_pattern_matches(texts[row].as_py(), kind):
                spans[row].append((kind, *match.span(0 if whole_matches else 1)))
                regex_spans.add((row, *match.span(1)))
    for row, start, end in set(_find_tagged_spans(texts, tagger)) - regex_spans:
        spans[row].append((TAGGED, start, end))
    return [
        sorted(row_spans, key=lambda span: (span[1], KINDS.index(span[0])))
        for row_spans in spans
    ]


def fit_tagger(examples: Sequence[Example]) -> LinearChainCRF:
    """Train the CRF tagger on full texts labeled with `(start, end)` secret spans in code points."""
    tokens = Tokens.of(pa.array([text for text, _ in examples], pa.string()))
    positions = np.flatnonzero(tokens.is_token)
    tags = np.full(len(tokens.starts), OUTSIDE)
    starts = tokens.starts[positions]
    ends = tokens.ends[positions]
    for text_offset, (text, spans) in zip(tokens.texts.starts, examples):
        for span in spans:
            start, end = (
                text_offset + len(text[:char_index].encode()) for char_index in span
            )
            span_positions = positions[
                np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)
            ]
            tags[span_positions] = INSIDE
            tags[span_positions[:1]] = BEGIN
    return fit_crf(tokens.features, tokens.is_token, tags, N_FEATURES)


def fit_tagger_to_corpus(
    docs: DataFrame,
    n_examples: int = N_EXAMPLES,
    seed: int = 0,
    n_texts: int = N_TEXTS,
    max_text_bytes: int = MAX_TEXT_BYTES,
) -> LinearChainCRF:
    """Train without labeled data, using fake credentials in `n_examples` synthetic files and in sampled corpus texts.

    Up to `n_texts` full texts are sampled uniformly from those of at most `max_text_bytes`. These two limits bound the
    data collected to the driver. Sampled text is labeled as non-secret, so texts that may contain a real secret are
    excluded.
    """
    sample_key = xxhash64("doc_id", text_or_empty(), lit(seed))
    eligible = docs.select(
        sample_key.alias("draw"), text_or_empty().alias("text")
    ).filter(octet_length("text") <= max_text_bytes)
    # Downsample first, otherwise every partition would send up to `n_texts` rows to the driver.
    downsampled = eligible.filter(
        (col("draw") / 2.0**64 + 0.5) * docs.count() < 2 * n_texts + 30
    )
    texts = [row.text for row in downsampled.orderBy("draw").limit(n_texts).collect()]
    clean_texts = [
        text
        for text in texts
        if not (
            _RANDOM_LOOKING.search(text) or any(_find_pattern_matches(text, "assign"))
        )
    ]
    generator = ExampleGenerator(seed)
    return fit_tagger(
        [
            *(generator.file() for _ in range(n_examples)),
            *map(generator.around, clean_texts),
        ]
    )


def scan_secrets(
    docs: DataFrame, tagger: LinearChainCRF, whole_matches: bool = False
) -> DataFrame:
    """Return one row per input row with `doc_id` and `spans`, a list of `(kind, start, end)` sorted by start and kind.

    Offsets are in code points and `end` is exclusive. Each regex in `PATTERNS` contributes its leftmost non-overlapping
    matches that meet its minimum length. Tagger spans are added as `tagged` unless a regex captured the same span. Null
    or empty texts have no spans. Only the text is scanned, so ids may be null or duplicated.
    An `assign` span covers only the value, ready for redaction; with `whole_matches` it starts at the credential name.
    Texts are never truncated, other columns are ignored, and an empty input returns no rows.
    """
    broadcast_tagger = BroadcastValue(docs.sparkSession, tagger)
    scan_udf = make_text_udf(
        lambda texts: pa.array(
            find_secrets(texts, broadcast_tagger.value, whole_matches), _SPANS
        ),
        "array<struct<kind string, start long, end long>>",
    )
    return docs.select("doc_id", scan_udf(text_or_empty()).alias("spans"))
