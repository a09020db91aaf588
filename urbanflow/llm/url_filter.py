"""Judges URLs by site rules and by a weighted vocabulary of unwanted terms.

A rule is a host and the beginning of a path, such as ``example.org/es/``. It
fits its host and all subdomains; the longest fitting rule wins. Where none
fits, an Aho-Corasick automaton looks for the vocabulary in one pass over the
lower-cased URL. A hit counts only between characters that are not letters or
digits. One strict term blocks the URL, and so do several different soft terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that by themselves mark a site as unfit for training data.
STRICT_TERMS = ("casino", "escorts", "hentai", "porn", "porno", "pornhub", "sexcam", "sexcams",
                "slots", "sportsbook", "torrents", "viagra", "warez", "xxx", "xvideos")
# Terms that also stand in harmless addresses, and count only together.
SOFT_TERMS = ("adult", "bet", "bonus", "cheap", "crack", "dating", "free", "gambling", "jackpot",
              "keygen", "loan", "nude", "pills", "poker", "sex", "torrent", "webcam", "win")
SOFT_HITS = 2

_VERDICT = "struct<rule:string,verdict:string,strict_term:string,soft_terms:int>"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    none = F.lit("")
    return F.coalesce(F.translate(host, _UPPER, _LOWER), none), F.coalesce(path, none)


def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term.lower(), (term.lower(), False))
    for term in strict:
        found.add_word(term.lower(), (term.lower(), True))
    found.make_automaton()
    return found


def _hits(found: ahocorasick.Automaton, url: str) -> tuple[str | None, int]:
    """The first strict term, and the number of different soft terms."""
    soft = set()
    for end, (term, strict) in found.iter(url):
        begin = end - len(term)
        if (begin >= 0 and url[begin].isalnum()) or url[end + 1 : end + 2].isalnum():
            continue
        if strict:
            return term, len(soft)
        soft.add(term)
    return None, len(soft)


def _fitting_rule(rules: dict[str, list[str]], host: str, path: str) -> str | None:
    best, suffix = None, host
    while suffix:
        for start in rules.get(suffix, ()):
            rule = suffix + start
            if path.startswith(start) and (best is None or len(rule) > len(best)):
                best = rule
        suffix = suffix.partition(".")[2]
    return best


def judge_urls(pages: DataFrame, rules: dict[str, str], url_column: str = "url",
               strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS,
               soft_hits: int = SOFT_HITS) -> DataFrame:
    """Adds host, path, rule, verdict (allow or block), strict_term and soft_terms.

    ``rules`` maps ``host/path`` to allow or block; the list is small enough to
    go along with every task. A null URL, or one without ``://``, has an empty
    host and path and fits no rule; its text is searched all the same. Columns
    of ``pages`` that have one of the added names are replaced. Every row is
    kept, repeated ones too.
    """
    verdicts = {k.partition("/")[0].lower() + "/" + k.partition("/")[2]: v
                for k, v in rules.items()}
    by_host: dict[str, list[str]] = {}
    for rule in verdicts:
        host, _, path = rule.partition("/")
        by_host.setdefault(host, []).append("/" + path)

    @F.arrow_udf(_VERDICT)
    def judge(parts: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        found = _automaton(strict, soft)
        for batch in parts:
            out = []
            for url, host, path in zip(*(x.to_pylist() for x in batch), strict=True):
                rule = _fitting_rule(by_host, host, path)
                term, several = _hits(found, (url or "").lower())
                block = term is not None or several >= soft_hits
                out.append({"rule": rule, "strict_term": term, "soft_terms": several,
                            "verdict": verdicts[rule] if rule else "block" if block else "allow"})
            yield pa.array(out, pa.struct([("rule", pa.string()), ("verdict", pa.string()),
                                           ("strict_term", pa.string()),
                                           ("soft_terms", pa.int32())]))

    host, path = host_and_path(F.col(url_column))
    added = ("rule", "verdict", "strict_term", "soft_terms")
    kept = [c for c in pages.columns if c not in ("host", "path", *added)]
    row = pages.select(F.struct(*kept).alias("row"), F.col(url_column).alias("url"),
                       host.alias("host"), path.alias("path"))
    row = row.withColumn("judged", judge("url", "host", "path"))
    return row.select("row.*", "host", "path", *(f"judged.{c}" for c in added))
