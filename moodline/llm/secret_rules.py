"""Regex rules for secret detection."""

from __future__ import annotations

import json
from dataclasses import astuple, dataclass, replace
from hashlib import sha256


@dataclass(frozen=True)
class Rule:
    """A secret detection rule: a Java regex, matched left to right without overlap.

    The secret is the capture `group`, which must extend to the end of the match. A match whose
    secret is shorter than `min_length` is discarded but still consumes its input. The reported span
    covers the secret, or the entire match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule definition, so that editing a rule changes its version."""
        # For compatibility with existing ledgers, omit `whole_match` from the hash when it is false.
        definition = astuple(self) if self.whole_match else astuple(self)[:4]
        return sha256(json.dumps(definition).encode()).hexdigest()[:16]


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Credentials in well-known formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("service_token", r"(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|AIza)[\w-]{20,}"),
    Rule("bearer", r"Bearer ([\w.~+/=-]{20,})", group=1),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1),
)

RULES = BASE_RULES + FORMAT_RULES

# Reports include an assignment's name in its span, whereas redaction replaces only the value.
REPORT_RULES = tuple(replace(rule, whole_match=rule.kind == "assign") for rule in RULES)
