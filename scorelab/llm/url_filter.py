"""Allow or block URLs using site rules and glob rules, all matched in a single pass over each URL."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal, get_args

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, translate

from scorelab.errors import SizeLimitError
from scorelab.llm.batches import map_texts
from scorelab.llm.shift_and import GlobAutomaton, escape

Verdict = Literal["allow", "block"]

# Every task keeps the automaton in memory, at a cost of 68 bytes per byte of rule text.
MAX_RULE_BYTES = 1_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Separates the host from the path in a canonical URL. Neither can contain this character.
_BARRIER = "#"


@dataclass(frozen=True)
class SiteRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Verdict
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in get_args(Verdict)
            or not self.host
            or _BARRIER in self.name
        ):
            raise ValueError(
                f"a rule allows or blocks, names a host, and has no {_BARRIER!r}: {self}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return f"*.{escape(self.host).encode().lower().decode()}{_BARRIER}{escape(self.path)}*"


class GlobRule(SiteRule):
    """A :class:`SiteRule` that treats ``*`` and ``?`` in the host and path as wildcards."""

    @property
    def pattern(self) -> str:
        return f"*.{self.host.encode().lower().decode()}{_BARRIER}{self.path}*"


# Block gambling, pill, pornography and advertising hosts, and paths with no useful text content.
DEFAULT_URL_RULES = (
    *(
        GlobRule("block", host)
        for host in ("*casino*", "*-bets.*", "*-pills.*", "adult-*", "*porn*", "xxx")
    ),
    *(GlobRule("block", host) for host in ("ads.*", "ads-*", "spam-*")),
    *(
        GlobRule("block", "*", path)
        for path in ("*/wp-admin/", "*/wp-login.php", "*/cgi-bin/", "*/cart/")
    ),
)


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host up to ``?`` or ``#``; empty if absent."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)


class UrlFilter:
    """Applies URL rules by precedence: site rules before glob rules, then longest first, then input order."""

    def __init__(self, rules: Iterable[SiteRule], default: Verdict = "allow") -> None:
        ranked = sorted(
            rules, key=lambda rule: (isinstance(rule, GlobRule), -len(rule.name))
        )
        patterns = [rule.pattern for rule in ranked]
        if sum(len(pattern.encode()) for pattern in patterns) > MAX_RULE_BYTES:
            raise SizeLimitError(f"more than {MAX_RULE_BYTES:,} bytes of URL rules")
        self._automaton = GlobAutomaton(patterns, _BARRIER)
        outcomes = [
            (default, None, False),
            *((rule.verdict, rule.name, isinstance(rule, GlobRule)) for rule in ranked),
        ]
        self._outcomes = pa.array(
            outcomes,
            pa.struct({"verdict": "string", "rule": "string", "is_glob": "bool"}),
        )

    def judge(self, url: Column | str = "url") -> Column:
        """Return a struct column with the ``verdict``, the name of the matched ``rule`` and its ``is_glob`` flag.

        A URL that matches no rule gets the default verdict and a null rule. A URL that is null or has no ``://`` is
        treated as having an empty host and path.
        """
        canonical_url = concat(
            lit("."), extract_host(url), lit(_BARRIER), extract_path(url)
        )
        return map_texts(
            self._judge_all,
            "struct<verdict: string, rule: string, is_glob: boolean>",
            canonical_url,
        )

    def _judge_all(self, urls: pa.Array) -> pa.Array:
        return self._outcomes.take(self._automaton.first_match(urls) + 1)
