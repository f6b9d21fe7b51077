"""Secret detection rules, each versioned by a hash of its content."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret using leftmost non-overlapping matches.

    A match is discarded, and its span is not searched again, if its `group` is shorter than
    `min_length` or has less than `min_entropy` bits of entropy per character. `hint` is an RE2
    prefilter that must match every text containing such a secret; it is required only if
    `pattern` is not suitable for RE2.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    min_entropy: float = 0.0
    hint: str | None = None

    @property
    def version(self) -> int:
        """A 64-bit content hash that changes whenever the rule does."""
        return int.from_bytes(
            hashlib.sha256(repr(self).encode()).digest()[:8], "big", signed=True
        )

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each secret in `text`."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match[self.group] or ""
            if len(value) >= self.min_length and _entropy(value) >= self.min_entropy:
                yield match.span()


def _entropy(value: str) -> float:
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities)


CORE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of common credentials, plus a fallback for high-entropy strings.
DEFAULT_RULES = (
    *CORE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{11,31}-----)?",
        hint="-----BEGIN ",
    ),
    SecretRule(
        "github", r"\b(?:gh[pousr]_|github_pat_)\w{36,}", hint="gh[pousr]_|github_pat_"
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", hint="xox[abprs]-"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}", hint="k_live_"),
    SecretRule("google", r"\bAIza[\w-]{35}", hint="AIza"),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", hint=r"\.eyJ"
    ),
    SecretRule(
        "bearer",
        r"\bBearer ([\w.~+/-]{20,}=*)",
        group=1,
        min_entropy=3.5,
        hint="Bearer ",
    ),
    SecretRule("url_login", r"(?<=://)[^\s:/@]+:[^\s/@]{3,}(?=@)", hint="://"),
    SecretRule(
        "random",
        r"(?<![\w+/])(?=[\w+/]*[0-9])[\w+/]{32,}={0,2}",
        min_entropy=4.6,
        hint=r"[\w+/]{32}",
    ),
)
