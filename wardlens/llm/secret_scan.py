"""Detect and redact credentials using regex rules and formats learned from examples.

The rules catch the obvious cases. One probabilistic automaton per kind of secret is then fitted to
labelled credentials, and the remaining corpus tokens provide a background model of ordinary text.
Every token whose length and alphabet match some kind is scored, and is flagged as a secret if it
is far more likely under that kind's format than under the background model.
"""

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import product
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, min_by, pmod, xxhash64

from wardlens.llm.automata import Format, infer_format
from wardlens.llm.batches import apply_text_udf
from wardlens.runtime.workspace import local_table
from wardlens.schemas import STRING, struct_of

# Rule name -> (pattern, minimum secret length). The last capture group is the secret.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
ORDINARY = "ordinary"
WORDLIKE = f"{ORDINARY}_wordlike"

_BASE62 = string.ascii_letters + string.digits
# Publicly documented token layouts, as (prefix, body alphabet, body length).
PUBLIC_LAYOUTS = {
    "temporary_access_key": ("ASIA", string.ascii_uppercase + "234567", 16),
    "github_token": ("ghp_", _BASE62, 36),
    "gitlab_token": ("glpat-", _BASE62 + "_-", 20),
    "google_api_key": ("AIza", _BASE62 + "_-", 35),
    "stripe_key": ("sk_live_", _BASE62, 24),
    "upper_case_hex": ("", string.digits + "ABCDEF", 32),
}
# Layouts of non-secret tokens that may be too rare in a corpus to be learned from it.
HARMLESS_LAYOUTS = {
    f"{ORDINARY}_number": ("", string.digits + "/-", 16),
    f"{ORDINARY}_capitals": ("", string.ascii_uppercase + "_-", 16),
    f"{ORDINARY}_encoded": ("", _BASE62 + "+/_-", 40),
    f"{WORDLIKE}_plain": ("", string.ascii_lowercase, 8),
    f"{WORDLIKE}_name": (
        "",
        _BASE62 + "/_-=" + (string.ascii_lowercase + "...") * 4,
        16,
    ),
    f"{WORDLIKE}_number": ("", string.digits + "...", 12),
}

_BASE64_CHARS = frozenset(_BASE62 + "+/_-")
_WORD_LENGTH = 8
_MAX_EXAMPLE_LENGTH = 256
_MIN_DISTINCT_CHARS = 8
_SPANS_SCHEMA = (
    "array<struct<kind string, start long, end long, score double, lead long>>"
)
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "score": pa.float64(),
    "lead": pa.int64(),
}


class Span(NamedTuple):
    """A secret's end-exclusive code point range. Only learned spans have a score, in bits.

    The full match starts ``lead`` code points earlier, at the name the secret is assigned to.
    """

    kind: str
    start: int
    end: int
    score: float | None = None
    lead: int = 0


class CandidateMatcher(NamedTuple):
    """Matches runs of at least ``shortest`` base64 or ``marks`` characters, plus any padding."""

    shortest: int
    marks: str = ""

    @property
    def pattern(self) -> str:
        return rf"[{re.escape(self.marks)}A-Za-z0-9+/_-]{{{max(self.shortest, 1)},}}={{0,2}}"


_LONG_TOKENS = CandidateMatcher(16)


@dataclass(frozen=True)
class SecretModel:
    """Flags tokens whose secret-to-background likelihood ratio is at least ``2 ** min_bits``.

    Formats model only character classes, so placeholders such as 'AAAA...' are rejected for having
    too few distinct characters. Tokens that are short or contain non-base64 characters are also
    compared against the ``wordlike`` formats.
    """

    kinds: dict[str, Format]
    ordinary: list[Format]
    min_bits: float = 16.0
    wordlike: Sequence[Format] = ()

    def candidates(self) -> list[CandidateMatcher]:
        """Return matchers for base64 tokens and for each extended alphabet a secret format uses."""
        min_lengths = {"": _LONG_TOKENS.shortest}
        for fmt in self.kinds.values():
            for extra_chars in "", "".join(sorted(fmt.marks - _BASE64_CHARS)):
                min_lengths[extra_chars] = min(
                    min_lengths.get(extra_chars, fmt.shortest), fmt.shortest
                )
        return [
            CandidateMatcher(length, extra_chars)
            for extra_chars, length in sorted(min_lengths.items())
        ]

    def assess(self, token: str) -> Span | None:
        """Return the span of the secret within a token, or None if there is none.

        Leading and trailing dots are included only if no secret is found without them. The score
        decides whether a leading 'name=' is part of the secret.
        """
        starts = len(token) - len(token.lstrip(".")), 0
        ends = (len(token.rstrip(".")), len(token))
        value_start = token.rstrip("=.").find("=") + 1
        for token_start, end in dict.fromkeys(product(starts, ends)):
            spans = (
                self._read(token, start, end)
                for start in {token_start, value_start or token_start}
            )
            if secrets := list(filter(None, spans)):
                return max(secrets, key=lambda span: (span.score, -span.start))
        return None

    def scan(self, texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
        cached_assess = cache(self.assess)
        for text, spans, tokens in _apply_rules(texts, self.candidates()):
            learned_spans = [
                span._replace(start=start + span.start, end=start + span.end)
                for start, end in tokens
                if (span := cached_assess(text[start:end]))
            ]
            yield text, sorted(
                [*spans, *_drop_nested_spans(learned_spans, spans)],
                key=lambda span: span.start,
            )

    def _read(self, token: str, start: int, end: int) -> Span | None:
        text = token[start:end]
        extra_chars = set(text.rstrip("=")) - _BASE64_CHARS
        log_probs = [
            (fmt.log_likelihood(text), kind)
            for kind, fmt in self.kinds.items()
            if fmt.admits(text) and extra_chars <= fmt.marks
        ]
        if not log_probs or len(set(text)) < min(_MIN_DISTINCT_CHARS, len(text) // 2):
            return None
        max_log_prob, kind = max(log_probs)
        wordlike = () if re.fullmatch(_LONG_TOKENS.pattern, text) else self.wordlike
        score = max_log_prob - max(
            fmt.log_likelihood(text) for fmt in (*self.ordinary, *wordlike)
        )
        return (
            Span(f"like_{kind}", start, end, score) if score >= self.min_bits else None
        )


def extract_corpus_examples(
    docs: DataFrame, matchers: Sequence[CandidateMatcher] = (_LONG_TOKENS,)
) -> DataFrame:
    """Return ``kind`` and ``value`` for rule matches, and for other tokens labelled as ordinary."""

    def label_tokens(texts: pa.Array) -> pa.Array:
        examples = [
            [(span.kind, text[span.start : span.end]) for span in spans]
            + [(ORDINARY, text[start:end]) for start, end in tokens]
            for text, spans, tokens in _apply_rules(texts, matchers)
        ]
        return pa.array(
            examples, pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
        )

    return_type = "array<struct<kind string, value string>>"
    return docs.select(inline(apply_text_udf(label_tokens, return_type, "text")))


def generate_public_examples(
    spark: SparkSession, examples_per_kind: int = 200
) -> DataFrame:
    """Generate random examples of the built-in layouts, so they need not appear in the corpus."""
    sample_chars = random.Random(0).choices
    rows = [
        (kind, prefix + "".join(sample_chars(alphabet, k=length)))
        for kind, (prefix, alphabet, length) in (
            PUBLIC_LAYOUTS | HARMLESS_LAYOUTS
        ).items()
        for _ in range(examples_per_kind)
    ]
    return local_table(spark, rows, struct_of(kind=STRING, value=STRING))


def learn_secret_model(
    examples: DataFrame, examples_per_kind: int = 1_000, max_examples: int = 100_000
) -> SecretModel:
    """Learn a format from the distinct ``value``s of each ``kind``.

    Kinds that start with 'ordinary' are non-secret, and at least one is required. Each kind's
    values are hashed into ``examples_per_kind`` buckets and one is sampled per bucket, so even the
    most frequent kind is spread over many tasks. Null examples and those too long to be a
    credential are excluded. Raises ``ValueError`` if the total sample exceeds ``max_examples``.
    """
    formats = _learn_formats(examples, examples_per_kind, max_examples)
    wordlike = [
        formats.pop(kind) for kind in list(formats) if kind.startswith(WORDLIKE)
    ]
    ordinary = [
        formats.pop(kind) for kind in list(formats) if kind.startswith(ORDINARY)
    ]
    if not ordinary:
        raise ValueError("The examples hold no ordinary tokens to compare with")
    return SecretModel(formats, ordinary, wordlike=wordlike)


def learn_ordinary_candidates(
    docs: DataFrame, model: SecretModel, max_examples: int = 1_000
) -> SecretModel:
    """Add a background format for short or non-base64 tokens, if the model scores such tokens.

    This requires another pass over the documents. Word-length tokens are always included, so that
    unlabelled credentials are too rare among the examples to be learned as ordinary.
    """
    if model.candidates() == [_LONG_TOKENS]:
        return model
    matchers = [
        CandidateMatcher(min(length, _WORD_LENGTH), extra_chars)
        for length, extra_chars in model.candidates()
    ]
    tokens = extract_corpus_examples(docs, matchers).where(col("kind") == ORDINARY)
    formats = _learn_formats(tokens, max_examples, max_examples)
    return replace(model, wordlike=[*model.wordlike, *formats.values()])


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``secrets``: the spans found in each full text, sorted by start and then by rule order.

    All rule matches are kept, even where they overlap. Learned spans, whose kinds start with
    ``like_``, are added for tokens that no rule covers. Null and empty texts have no spans.
    """

    def find_secret_spans(texts: pa.Array) -> pa.Array:
        span_lists = [spans for _, spans in model.scan(texts)]
        return pa.array(span_lists, pa.list_(pa.struct(_SPAN_FIELDS)))

    return docs.withColumn(
        "secrets", apply_text_udf(find_secret_spans, _SPANS_SCHEMA, "text")
    )


def redact_text(
    text: Column | str, model: SecretModel, placeholder: str = "[SECRET]"
) -> Column:
    """Replace each merged secret span with ``placeholder``. Returns null if there is no secret."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = (
            _redact(*scan_result, placeholder) for scan_result in model.scan(texts)
        )
        return pa.array(redacted, pa.string())

    return apply_text_udf(redact_batch, "string", text)


def redact_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Redact secrets in ``text`` and update ``n_chars``, if present, for the changed rows."""
    redacted = redact_text("text", model)
    updates = {"text": redacted, "n_chars": F.length(redacted)}
    return docs.withColumns(
        {
            name: coalesce(value, name)
            for name, value in updates.items()
            if name in docs.columns
        }
    )


def _learn_formats(
    examples: DataFrame, examples_per_kind: int, max_examples: int
) -> dict[str, Format]:
    valid_examples = (
        examples.select("kind", "value")
        .dropna()
        .where(F.length("value") <= _MAX_EXAMPLE_LENGTH)
    )
    value_hash = xxhash64("value")
    buckets = valid_examples.groupBy("kind", pmod(value_hash, examples_per_kind))
    sampled_rows = buckets.agg(min_by("value", value_hash)).take(max_examples + 1)
    if len(sampled_rows) > max_examples:
        raise ValueError(f"The kinds give more than {max_examples} examples")
    samples = defaultdict(list)
    for kind, _, value in sampled_rows:
        samples[kind].append(value)
    return {kind: infer_format(values) for kind, values in samples.items()}


def _drop_nested_spans(
    learned_spans: Iterable[Span], rule_spans: Iterable[Span]
) -> Iterator[Span]:
    """Yield the learned spans that are not contained in another span."""
    max_end = 0
    for span in sorted(
        [*rule_spans, *learned_spans], key=lambda span: (span.start, -span.end)
    ):
        if span.score is not None and span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _redact(text: str, spans: list[Span], placeholder: str) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span.start > cursor or not parts:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else None


def _apply_rules(
    texts: pa.Array, matchers: Sequence[CandidateMatcher]
) -> Iterator[tuple[str, list[Span], set[tuple[int, int]]]]:
    """Yield each text, its rule spans, and the offsets of candidate tokens they do not fully cover.

    Arrow's much faster regex engine is used first to prefilter the texts for each pattern.
    """
    token_patterns = [matcher.pattern for matcher in matchers]
    patterns = [*token_patterns, *(pattern for pattern, _ in RULES.values())]
    has_match = {
        pattern: pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in patterns
    }
    for row, data in enumerate(texts.to_pylist()):
        text = data.decode(errors="replace")
        matches = {
            p: re.finditer(p, text, re.ASCII) if has_match[p][row] else ()
            for p in patterns
        }
        spans = [
            Span(kind, *match.span(match.lastindex), lead=len(match[0]) - len(secret))
            for kind, (pattern, min_length) in RULES.items()
            for match in matches[pattern]
            if len(secret := match[match.lastindex]) >= min_length
        ]
        covered = bytearray(len(text))
        for span in spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        # A token counts as covered if only an assignment's name or trailing dots are unmatched.
        assignment_ends = {span.end for span in spans if span.kind == "assign"}
        tokens = {
            match.span()
            for pattern in token_patterns
            for match in matches[pattern]
            if match.end() not in assignment_ends
            and covered.find(
                0, match.start(), match.start() + len(match[0].rstrip("."))
            )
            >= 0
        }
        yield text, spans, tokens
