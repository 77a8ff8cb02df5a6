"""URL filter: host and path rules first, then a weighted vocabulary of URL terms.

One Aho-Corasick pass finds all terms of a URL.  A term counts only between characters that are
neither letters nor digits; a plural s counts as part of it.  One strict term, or two different soft ones, block the URL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Terms that block a URL on their own: adult, betting, advertising and tracking, spam and fraud.
STRICT_TERMS = (
    "porn", "porno", "pornography", "xxx", "hentai", "camgirls", "sexcam", "escorts", "nsfw", "milf", "bdsm", "livesex", "sexchat",
    "onlinecasino", "sportsbook", "freespins", "livecasino",
    "adserver", "adservice", "popunder", "clickbait",
    "warez", "phishing", "malware", "linkfarm", "spamlink")
#: Terms that block a URL only together with others, by the same categories.
SOFT_TERMS = (
    "adult", "sex", "sexy", "nude", "naked", "erotic", "erotica", "dating", "hookup", "fetish", "stripper", "webcam", "lingerie",
    "casino", "poker", "bet", "betting", "gambling", "gamble", "slots", "jackpot", "roulette", "blackjack", "baccarat", "bingo",
    "lottery", "lotto", "wager", "bookmaker", "bookie", "odds", "win", "bonus",
    "spam", "viagra", "cialis", "pills", "pharmacy", "loan", "payday", "crack", "keygen", "torrent", "free", "cheap", "hot",
    "replica", "giveaway", "backlink", "seo")
#: Soft terms of advertising and tracking.  In a query or fragment they only tell how a reader came, so they count before it.
TRACKING_TERMS = ("ad", "advert", "advertising", "banner", "popup", "sponsored", "affiliate", "click", "track", "tracker", "tracking",
                  "pixel", "beacon", "telemetry", "retargeting", "promo")

_HOST = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_QUERY = re.compile("[?#]")
_BLANK = re.compile(r"\s")
_UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty for a null or a text without ``://``."""
    found = _HOST.search(url or "")
    return (found[1].translate(_UPPER_TO_LOWER), found[2]) if found else ("", "")


def url_verdict(url: Column, rules: Sequence[tuple[str, str]], strict: Sequence[str] = STRICT_TERMS,
                soft: Sequence[str] = SOFT_TERMS, tracking: Sequence[str] = TRACKING_TERMS, soft_limit: int = 2) -> Column:
    """(host, path, rule, verdict) of ``url``.

    ``rules`` are (``host/path``, ``block`` or ``allow``).  A rule holds for its host and all subdomains
    where the path starts with the rule's; the longest wins over others and over the vocabulary.
    A null or empty URL has no terms, so it is allowed.  Soft terms don't count in running text: blanks and no ``://``.
    """
    by_host: dict[str, list[tuple[str, str, str]]] = {}
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r)):
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append((slash + path, rule, verdict))

    def by_rule(host: str, path: str) -> tuple[str, str] | None:
        labels = host.split(".")
        fitting = [(rule, verdict) for i in range(len(labels)) for start, rule, verdict in by_host.get(".".join(labels[i:]), ())
                   if path.startswith(start)]
        return max(fitting, key=lambda r: len(r[0]), default=None)

    before_query = set(tracking) - {*strict, *soft}

    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms = ahocorasick.Automaton()
        for term in (*soft, *tracking):
            terms.add_word(term, (term, 1))
        for term in strict:
            terms.add_word(term, (term, soft_limit))
        if len(terms):
            terms.make_automaton()

        def by_terms(url: str) -> str:
            found, query, address = {}, _QUERY.search(url), "://" in url or not _BLANK.search(url)
            for end, (term, weight) in terms.iter(url) if len(terms) else ():
                start, after = end - len(term) + 1, end + 1
                after += url[after:after + 1] == "s"
                if (url[start - 1:start].isalnum() or url[after:after + 1].isalnum() or not (address or weight >= soft_limit)
                        or (term in before_query and query and start > query.start())):
                    continue
                found[term] = weight
            return "block" if sum(found.values()) >= soft_limit else "allow"

        for column in columns:
            rows = []
            for url in column.to_pylist():
                host, path = split_url(url)
                rule, verdict = by_rule(host, path) or (None, None)
                rows.append((host, path, rule, verdict or by_terms((url or "").lower())))
            parts = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.StructArray.from_arrays([pa.array(p, pa.string()) for p in parts], ["host", "path", "rule", "verdict"])

    return F.arrow_udf(judge, "host string, path string, rule string, verdict string")(url)
