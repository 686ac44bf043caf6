"""URL allowlist and blocklist matching with a broadcast trie."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from textlens.llm.corpus import text_or_empty, with_struct_fields
from textlens.llm.expressions import ascii_lower
from textlens.llm.tasks import make_row_udf

ALLOW, BLOCK = "allow", "block"
# Every executor process holds the trie, so cap it at about half a million typical rules.
MAX_RULE_CHARS = 10_000_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Sentinel trie keys that cannot collide with a host label or path segment.
_PATHS, _ENDINGS = 0, 1


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"a rule needs allow or block, a host and a path from '/': {self}"
            )

    @classmethod
    def parse(cls, line: str) -> UrlRule:
        """Read a line such as ``block example.com/de/``."""
        verdict, _, target = line.strip().partition(" ")
        host, slash, path = target.strip().partition("/")
        return cls(verdict, host, slash + path)


def build_trie(rules: Iterable[UrlRule], max_chars: int = MAX_RULE_CHARS) -> dict:
    """Build a trie of rules keyed by reversed host labels, then by path segments."""
    trie: dict = {}
    for rule in rules:
        host = rule.host.translate(_LOWER)
        name = host + rule.path
        max_chars -= len(name)
        if max_chars < 0:
            raise ValueError(
                "the rules are too long to broadcast; raise max_rule_chars"
            )
        *segments, last_segment = rule.path.split("/")
        node = trie
        for key in (
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _ENDINGS,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        ranked_rule = (len(name), len(host), rule.verdict == BLOCK, name, rule.verdict)
        node[last_segment] = max(ranked_rule, node.get(last_segment, ranked_rule))
    return trie


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the name and verdict of the longest matching rule, or None if no rule matches.

    Lookup cost depends on the URL's host labels and path segments, not on the number of rules.
    """
    best = max(
        _iter_matching_rules(trie, host.split("."), path.split("/")), default=None
    )
    return best[-2:] if best else None


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    url_col: str = "url",
    max_rule_chars: int = MAX_RULE_CHARS,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and its ``verdict``, without a shuffle.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, includes any port, and has A-Z
    lowercased. The path continues up to ``?`` or ``#``. The matching rule with the longest combined
    host and path takes precedence. Ties are broken by the longer host, then in favor of ``block``.

    If no rule matches, ``rule`` is null and the verdict is ``default``. This includes null URLs
    and URLs without ``://``, whose host and path are empty. Rows are evaluated independently, so
    duplicate rows and null ids are safe. Long URLs are not truncated, empty input gives empty
    output, and existing columns with the output names are overwritten.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be allow or block, not {default!r}")
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(
        build_trie(rules, max_rule_chars)
    )
    match_udf = make_row_udf(
        lambda host, path: longest_match(broadcast_trie.value, host, path)
        or (None, default),
        "rule string, verdict string",
    )
    url = text_or_empty(url_col)
    parsed_df = pages.withColumns(
        {
            "host": ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )
    return with_struct_fields(parsed_df, match_udf("host", "path"), ["rule", "verdict"])


def _iter_matching_rules(
    trie: dict, labels: list[str], segments: list[str]
) -> Iterator[tuple]:
    for label in reversed(labels):
        if (trie := trie.get(label)) is None:
            return
        node = trie.get(_PATHS)
        for segment in segments:
            if node is None:
                break
            # A rule may end mid-segment, so its last segment is matched as a prefix.
            for length, rules_by_prefix in node.get(_ENDINGS, {}).items():
                if segment[:length] in rules_by_prefix:
                    yield rules_by_prefix[segment[:length]]
            node = node.get(segment)
