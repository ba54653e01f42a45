"""Detect and mask credentials that match known patterns or are assigned to sensitive names."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planfold.llm.assignments import Value, find_assignments
from planfold.llm.tasks import map_texts

# Patterns that indicate a secret regardless of context. Group 1 captures the credential itself.
SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{14,})"),
    "hex": re.compile(r"([0-9a-f]{16,})"),
}
MIN_CREDENTIAL_CHARS = 12
LITERAL = "literal"

# Confidence that a variable holds a credential, keyed by the last one or two words of its name.
SENSITIVE_NAMES = {
    **dict.fromkeys(("password", "passwd", "passphrase", "secret"), 1.0),
    **dict.fromkeys(
        ("apikey", "accesskey", "privatekey", "secretkey", "signingkey"), 1.0
    ),
    **dict.fromkeys(("token", "pwd", "pass", "credential", "credentials"), 0.9),
    **dict.fromkeys(("auth", "authorization", "bearer"), 0.7),
    **dict.fromkeys(("key", "salt"), 0.55),
}
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(?i:change_?me|example|placeholder|redacted|undefined|password|your[\w -]*)"
    r"|(.)\1*|<.*>|\[.*\]|[$%]?[{(].*[)}]s?|\$\w+"
)
_VARIABLE = re.compile(r"(?:[^\W\d]|[.-])+")
_CHARACTER_CLASSES = tuple(map(re.compile, ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]")))
_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double>>"


class Finding(NamedTuple):
    """A detected secret's span in code points; the credential itself begins at `value_start`."""

    kind: str
    start: int
    end: int
    score: float
    value_start: int


def find_secrets(docs: DataFrame, *, min_score: float = 0.5) -> DataFrame:
    """Add or replace `secrets`: the `kind`, `start`, `end` and `score` of each secret in `text`.

    `SECRET_PATTERNS` findings score 1, may overlap, and span the full match. A 'literal' finding
    is a value they don't cover that is assigned to a sensitive name, directly or via constants,
    and scores at least `min_score`. Spans are in code points, sorted by start and then by kind
    (pattern order, literals last). Null or empty text has no findings. Each row is scanned
    independently and in full, without a shuffle.
    """

    def scan_batch(texts: pa.Array) -> list:
        return [
            [finding[:4] for finding in scan_text(text, min_score)]
            for text in texts.to_pylist()
        ]

    return docs.withColumn(
        "secrets", map_texts(docs.sparkSession, scan_batch, _FINDINGS_SCHEMA)
    )


def mask_secrets(
    docs: DataFrame, *, mask: str = "[SECRET]", min_score: float = 0.5
) -> DataFrame:
    """Replace credentials in `text` with `mask`, preserving key names, nulls and other columns."""

    def mask_batch(texts: pa.Array) -> list[str | None]:
        scanned = ((text, scan_text(text, min_score)) for text in texts.to_pylist())
        return [
            _mask_findings(text, findings, mask) if findings else None
            for text, findings in scanned
        ]

    masked_text = map_texts(docs.sparkSession, mask_batch, "string")
    return docs.withColumn("text", F.coalesce(masked_text, "text"))


def scan_text(text: str, min_score: float) -> list[Finding]:
    pattern_findings = [
        Finding(kind, *match.span(), 1.0, match.start(1))
        for kind, pattern in SECRET_PATTERNS.items()
        if kind != "assign" or "=" in text or ":" in text
        for match in pattern.finditer(text)
        if len(match[1]) >= MIN_CREDENTIAL_CHARS
    ]
    findings, covered_to = [], 0
    for finding in sorted(
        [*pattern_findings, *_find_secret_literals(text, min_score)],
        key=lambda x: x.start,
    ):
        if finding.kind != LITERAL or finding.end > covered_to:
            findings.append(finding)
            covered_to = max(covered_to, finding.end)
    return findings


def _find_secret_literals(text: str, min_score: float) -> Iterator[Finding]:
    """Yield the literals that make up each suspected secret, located where they are defined."""
    seen: set[Value] = set()
    for name, value in find_assignments(text):
        score = (name_score := _score_name(name)) and name_score * _score_value(value)
        pending = [value] if score and score >= min_score else []
        while pending:
            if (part := pending.pop()) not in seen:
                seen.add(part)
                pending += part.parts
                if part.span and part.text:
                    yield Finding(LITERAL, *part.span, score, part.span[0])


def _score_name(name: str) -> float:
    """Score a name by its suffix only, so `password_file` and `token_count` are not flagged."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    return max(SENSITIVE_NAMES.get("".join(words[-count:]), 0.0) for count in (1, 2))


def _score_value(value: Value) -> float:
    """Score a value from 0 to 1: higher for quotes and mixed character types, lower for phrases."""
    text = value.text
    if len(text) < 6 or _PLACEHOLDER.fullmatch(text):
        return 0.0
    if not value.quoted and _VARIABLE.fullmatch(text):
        return 0.0
    n_char_classes = sum(
        pattern.search(text) is not None for pattern in _CHARACTER_CLASSES
    )
    score = min(0.2 + 0.2 * value.quoted + 0.2 * n_char_classes, 1.0)
    return score / 3 if text.count(" ") > 1 else score


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    parts, offset = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start >= offset:
            parts += [text[offset:start], mask]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
