"""Detect and redact credentials in text.

A single Aho-Corasick pass searches for the keywords of all rules. A rule's regex runs only on a
keyword hit, anchored at that position. Formats with an embedded checksum are also validated.

The automaton scans a normalised copy of the text, which is lowercased and has every hexadecimal
digit mapped to "0". This allows long runs of digits to be matched as ordinary keywords.
"""

from __future__ import annotations

import base64
import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column

from ledgermill.functions.columns import ColumnOrName
from ledgermill.llm.frames import apply_text_udf

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

NORMALIZATION_TABLE = bytes(
    ord("0") if chr(b) in string.hexdigits else b for b in range(256)
).lower()

# Standard encoding alphabets and the Bech32 checksum generator (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


class Span(NamedTuple):
    """The location of a secret as code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. Every match of `pattern` must begin with one of `keywords`.

    Matches are found left to right and do not overlap. `group` is the capture group containing the
    secret. If `accepts` rejects it, the match is discarded and scanning resumes after the match.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[str], bool] = bool
    group: int = 0


def has_crc32(token: str) -> bool:
    """Check that the last six characters are the Base62-encoded CRC-32 of the random part."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def has_bech32_checksum(key: str) -> bool:
    prefix, _, data = key.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    values = [
        *(c >> 5 for c in prefix_bytes),
        0,
        *(c & 31 for c in prefix_bytes),
        *map(BECH32.index, data),
    ]
    remainder = 1
    for value in values:
        xor_terms = (
            term
            for bit, term in enumerate(BECH32_GENERATOR)
            if remainder >> 25 + bit & 1
        )
        remainder = reduce(int.__xor__, xor_terms, (remainder & 0x1FFFFFF) << 5 ^ value)
    return remainder == 1


def has_base58_checksum(key: str) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256."""
    number = _decode_base_n(key, BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def has_luhn_digit(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_key_material(block: str) -> bool:
    """Check that an ASCII-armoured block contains Base64 data, not a documentation placeholder."""
    return re.search(r"[A-Za-z0-9+/]{40}", block) is not None


def has_signing_header(token: str) -> bool:
    """Check that a JWT header decodes to an object with an `alg` field."""
    header = token.partition(".")[0]
    if len(header) % 4 == 1:
        return False
    decoded = base64.urlsafe_b64decode(header + "==")
    return b'"alg"' in decoded and decoded.rstrip().endswith(b"}")


def has_min_length(min_length: int) -> Callable[[str], bool]:
    return lambda secret: len(secret) >= min_length


# Secrets that can only be identified by their context or character pattern.
GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        has_min_length(6),
        group=1,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", has_min_length(20)),
    Rule("hex", ("0" * 24,), r"[0-9a-f]+", has_min_length(24)),
)

# Published formats with an embedded checksum, which is used to filter out false positives.
CHECKSUM_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[0-9A-Za-z]{36}\b",
        has_crc32,
    ),
    Rule("npm", ("npm_",), r"\bnpm_[0-9A-Za-z]{36}\b", has_crc32),
    Rule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        has_bech32_checksum,
    ),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{BASE58}]{{107}}\b",
        has_base58_checksum,
    ),
    Rule(
        "card",
        ("0" * 16, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        r"\b(?<!\d[.-])(?:4\d|5[1-5])\d\d([ -]?)\d{4}\1\d{4}\1\d{4}\b",
        has_luhn_digit,
    ),
)

# Published formats without a checksum, validated by structure instead: ASCII-armoured private
# keys (RFC 7468, RFC 9580) and signed JWTs (RFC 7519). The patterns never backtrack and stop at
# their delimiters, so scanning takes linear time even on text with many opening delimiters.
STRUCTURE_RULES = (
    Rule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ((?:[A-Z0-9]+ )?PRIVATE KEY(?: BLOCK)?)-----"
        r"(?:[^-]++|-(?!----))*+-----END \1-----",
        has_key_material,
    ),
    Rule(
        "web_token",
        ("eyJ",),
        r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]{20,}",
        has_signing_header,
    ),
)

RULES = GENERIC_RULES + CHECKSUM_RULES + STRUCTURE_RULES


def secret_spans(
    text_col: ColumnOrName = "text",
    rules: Sequence[Rule] = RULES,
    whole_matches: bool = False,
) -> Column:
    """Return (`kind`, `start`, `end`) for every secret in the text, ordered by start, then rule.

    Spans of different kinds may overlap. Null or empty text returns an empty array. With
    `whole_matches`, a span covers the full regex match, such as a name and its assigned value.
    """
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )

    def scan(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner(rules)
        spans = [scanner.spans(text or "", whole_matches) for text in texts.to_pylist()]
        return pa.array(spans, pa.list_(span_type))

    return apply_text_udf(scan, SPANS_SCHEMA, text_col)


def redact_secrets(
    text_col: ColumnOrName = "text", rules: Sequence[Rule] = RULES
) -> Column:
    """Replace each secret with `[REDACTED]`, merging overlapping spans. Nulls are preserved."""

    def redact(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner(rules)
        return pa.array(
            [text and scanner.redact(text) for text in texts.to_pylist()], pa.string()
        )

    return apply_text_udf(redact, "string", text_col)


class SecretScanner:
    """Scans individual strings for secrets using precompiled rules."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = list(rules)
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(set)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[_normalize_text(keyword)].add(rule_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), rule_ids))
        self._keywords.make_automaton()

    def spans(self, text: str, whole_matches: bool = False) -> list[Span]:
        matches = []
        scan_offsets = [0] * len(self._rules)
        for last_idx, (length, rule_ids) in self._keywords.iter(_normalize_text(text)):
            start = last_idx + 1 - length
            for rule_id in rule_ids:
                if start < scan_offsets[rule_id]:
                    continue
                if match := self._patterns[rule_id].match(text, start):
                    rule, scan_offsets[rule_id] = self._rules[rule_id], match.end()
                    if rule.accepts(match[rule.group]):
                        group = 0 if whole_matches else rule.group
                        matches.append((match.start(group), rule_id, match.end(group)))
        return [
            Span(self._rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(matches)
        ]

    def redact(self, text: str) -> str:
        parts, offset = [], 0
        for span in self.spans(text):
            if span.start >= offset:
                parts += [text[offset : span.start], "[REDACTED]"]
            offset = max(offset, span.end)
        return "".join([*parts, text[offset:]])


def _normalize_text(text: str) -> str:
    """Normalise text to one ASCII character per code point, so that offsets are preserved."""
    return (
        text.encode("ascii", "replace").translate(NORMALIZATION_TABLE).decode("ascii")
    )


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
