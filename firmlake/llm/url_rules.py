"""URL rules that only the URLs they may match ever see.

A rule is a pattern, and every URL it matches holds certain whole tokens
(runs of letters and digits). Each rule is filed under the one of these that
fewest other rules need; a URL looks up its own tokens and runs the regular
expressions filed there. A list of a hundred thousand rules then costs a URL
a few lookups.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

_TOKEN = re.compile(r"[a-z0-9]+")
_HOST_AND_PATH = re.compile(r"://([^/?#]*)([^?#]*)")
#: Rules travel to every task, so a longer list is refused.
MOST_RULES = 1_000_000


@dataclass(frozen=True)
class Rule:
    """A pattern over ``host`` + ``path`` and what it decides.

    ``name`` is what results show, null for patterns that only decide.
    ``tokens`` are whole tokens of every URL that the pattern matches; without
    any, the pattern runs on every URL. The longest ``name`` wins.
    """

    pattern: str
    verdict: str
    tokens: tuple[str, ...]
    name: str | None = None


def address_rule(verdict: str, address: str) -> Rule:
    """A rule for a host, its subdomains and the paths under a prefix, written ``host/prefix``.

    The last token of a prefix may go on in the URL (``/en/1`` fits
    ``/en/12``), so it is no key unless something ends it.
    """
    host, _, path = address.partition("/")
    host = host.lower()
    whole = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", f"/{path}".lower())
    return Rule(rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape('/' + path)}", verdict, (*_TOKEN.findall(host), *whole), address)


def host_word_rule(word: str, verdict: str = "block") -> Rule:
    """A rule for hosts with ``word`` as a part between dots and hyphens."""
    return Rule(rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-][^/]*)?(?:/|$)", verdict, (word,))


#: Words that whole hosts are named for when they sell, bet or track.
UNWANTED_HOST_WORDS = (
    "ads", "adserver", "adult", "bet", "bets", "betting", "casino", "doubleclick", "escort", "gambling", "jackpot",
    "lottery", "malware", "payday", "phishing", "pills", "poker", "porn", "replica", "slots", "spam", "tracker",
    "viagra", "warez", "xxx",
)


class RuleIndex:
    """Rules filed under their rarest token."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        rules = list(rules)
        if len(rules) > MOST_RULES:
            raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} are sent to every task")
        held = Counter(t for rule in rules for t in set(rule.tokens))
        self.by_token: dict[str, list[tuple[re.Pattern[str], Rule]]] = defaultdict(list)
        for rule in rules:
            key = min(rule.tokens, key=lambda t: (held[t], -len(t), t), default="")
            self.by_token[key].append((re.compile(rule.pattern), rule))

    def candidates(self, address: str) -> Iterator[tuple[re.Pattern[str], Rule]]:
        for token in {"", *_TOKEN.findall(address.lower())}:
            yield from self.by_token.get(token, ())

    def best(self, address: str) -> Rule | None:
        """The matching rule with the longest name; among unnamed ones, a block before an allow."""
        fits = [rule for pattern, rule in self.candidates(address) if pattern.search(address)]
        return max(fits, key=lambda r: (len(r.name or ""), r.verdict == "block", r.pattern), default=None)


def host_and_path(url: str | None) -> tuple[str, str]:
    """A URL's host, with A-Z lower-cased, and its path; both empty without ``://``."""
    found = _HOST_AND_PATH.search(url or "")
    if not found:
        return "", ""
    host = found[1].translate({c: c + 32 for c in range(65, 91)})
    return host, found[2]


def judged_urls(pages: DataFrame, rules: Iterable[Rule], otherwise: str = "allow") -> DataFrame:
    """Each page's ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored. Where
    several rules match, the longest wins; where none does, the verdict is
    ``otherwise``. A null URL, or one without ``://``, has an empty host and
    path. One row per input row, without a shuffle.
    """
    index = RuleIndex(rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [host_and_path(url) for url in batch.column("url").to_pylist()]
            best = [index.best(host + path) if host or path else None for host, path in parts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"),
                    pa.array([host for host, _ in parts], pa.string()),
                    pa.array([path for _, path in parts], pa.string()),
                    pa.array([rule and rule.name for rule in best], pa.string()),
                    pa.array([rule.verdict if rule else otherwise for rule in best], pa.string()),
                ],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    return pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url").mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string"
    )
