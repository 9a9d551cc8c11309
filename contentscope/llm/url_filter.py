"""URL filtering by site rules and a weighted vocabulary.

Site rules come first. Other URLs are scanned once by an Aho-Corasick automaton
for strict and soft terms that stand as words of their own. One strict term
rejects a URL, and so do several distinct soft ones. Many words are harmless
alone but not in company: ``bets`` is soft, ``free bets`` is strict.

Everyday words weigh less. ``loans`` and ``pills`` count only beside a soft term,
and pairs like ``ad tracking`` only in a host's name, as articles are written
about them too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words of gambling, pharmacy and adult sites, each kind with those that usually stand beside them there.
COMPANIONS = (
    ("bet bets betting blackjack casino casinos gambling jackpot jackpots poker pokies roulette slots sportsbook",
     "bonus bonuses free live lucky online play spin spins win winner winners winning wins"),
    ("cialis kamagra levitra phentermine tramadol valium viagra xanax",
     "buy cheap cheapest discount discounted online order overnight wholesale"),
    ("naked nude", "girls"),
)
#: The same for words that also stand in the addresses of ordinary articles. They count in a host's name.
HOST_COMPANIONS = (
    ("adult erotic naked nude nudes sex sexy",
     "cam cams chat clips dating movies pics tube videos x xx"),
    ("meds pharmacy pill pills steroids",
     "buy cheap cheapest discount discounted online order overnight wholesale"),
    ("loan loans payday", "cash guaranteed instant quick"),
    ("replica replicas", "bags cheap handbags rolex watches"),
    ("ad ads adverts", "click clicks popup popups server track tracker trackers tracking"),
    ("backlink backlinks spam", "bot bots farm farms"),
    ("backlinks followers likes", "buy cheap"),
)


def _pairs(words: str, companions: str) -> set[str]:
    """Each word before and after each companion, apart and written as one."""
    return {gap.join(pair) for word in words.split() for other in companions.split()
            for pair in ((word, other), (other, word)) for gap in (" ", "")}


#: Terms that reject a URL on their own.
STRICT_TERMS = tuple(sorted({*"""adware bestiality blowjob blowjobs camgirl camgirls camsex camwhore camwhores cumshot
cumshots deepthroat gangbang gangbangs handjob handjobs hentai linkfarm milf milfs porn porno pornhub pornos pornstar
pornstars porntube redtube sexcam sexcams upskirt xhamster xnxx xvideos xxx xxxx youporn""".split(),
                             *(pair for kind in COMPANIONS for pair in _pairs(*kind))}))
#: Terms that do so in a host's name.
HOST_TERMS = tuple(sorted({pair for kind in HOST_COMPANIONS for pair in _pairs(*kind)}))
#: Terms of which several distinct ones reject a URL.
SOFT_TERMS = tuple("""baccarat bdsm bet bets betting blackjack bookie bookies bookmaker bookmakers boobs busty casino casinos
cialis erotic erotica fetish fetishes gamble gambler gamblers gambling hookup hookups horny jackpot jackpots kamagra keygen
keygens kinky levitra nsfw nude nudes payday phentermine poker pokies roulette sexy sportsbook sportsbooks stripper strippers
striptease swinger swingers topless tramadol valium viagra wager wagering wagers warez xanax""".split())
#: Terms that count as soft beside a soft one.
EVERYDAY_TERMS = tuple("""adult adults backlink backlinks bingo bonus bonuses escort escorts loan loans lottery lotto meds naked
nudity pharmacy pill pills replica replicas sex slot slots spam steroid steroids torrent torrents webcam webcams""".split())

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_GAP = re.compile(r"[\W_]+")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (ASCII letters in lower case) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((at for at in map(rest.find, "?#") if at >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.translate(_LOWER), slash + path


def _spaced(text: str) -> str:
    """The words of a text, with one space before and after each."""
    return f" {_GAP.sub(' ', text).strip()} "


@lru_cache(maxsize=4)
def _automaton(*kinds: tuple[str, ...]):
    """Finds the terms of all kinds, each with the number of its kind; a term of several kinds has the last."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, terms in enumerate(kinds):
        for term in terms:
            found.add_word(_spaced(term), (kind, term.removesuffix("s")))
    if len(found):
        found.make_automaton()
    return found


def _found(text: str, *kinds: tuple[str, ...]) -> set[tuple[int, str]]:
    terms = _automaton(*kinds)
    return {hit for _, hit in terms.iter(_spaced(text))} if len(terms) else set()


def count_terms(url: str, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS,
                host_only: tuple[str, ...] = HOST_TERMS, everyday: tuple[str, ...] = EVERYDAY_TERMS) -> tuple[int, int]:
    """How many distinct strict and soft terms a URL holds, each between characters that are no letters or digits.

    A term of several words is found whatever parts them in the URL, ``%20``
    included. Singular and plural count as one. Terms of ``host_only`` are strict
    in the host, and those of ``everyday`` are soft if a soft one is there too.
    """
    hits = _found(unquote(url).translate(_LOWER), everyday, soft, strict)
    of_kind = [sum(kind == k for kind, _ in hits) for k in range(3)]
    n_strict = of_kind[2] + len(_found(split_url(url)[0], host_only))
    return n_strict, of_kind[1] + of_kind[0] if of_kind[1] else 0


def matching_rule(host: str, path: str, rules: dict[str, list[str]]) -> str | None:
    """The longest rule for this host or a domain above it whose path begins the URL's path; ``rules`` by domain."""
    fitting = []
    while host:
        fitting += [rule for rule in rules.get(host, ()) if path.startswith(rule[len(host):])]
        host = host.partition(".")[2]
    return max(fitting, key=len, default=None)


def judge_urls(url: Column, rules: Iterable[tuple[str, str]] = (), strict: Iterable[str] = STRICT_TERMS,
               soft: Iterable[str] = SOFT_TERMS, min_soft: int = 2) -> Column:
    """A struct for each URL: host, path, rule, n_strict, n_soft, verdict (``allow`` or ``block``).

    ``rules`` are (verdict, ``host/path``). The longest one that fits decides; a
    rule fits its host and all subdomains if the URL's path starts with the
    rule's. Other URLs are blocked for one strict term or ``min_soft`` distinct
    soft ones. Null URLs and those without ``://`` have an empty host and path,
    fit no rule, and are still scanned for terms. Terms of a host and everyday
    terms are those of ``count_terms``.
    """
    verdicts = {rule: verdict for verdict, rule in rules}
    by_domain: dict[str, list[str]] = {}
    for rule in verdicts:
        by_domain.setdefault(rule.partition("/")[0], []).append(rule)
    strict, soft = tuple(strict), tuple(soft)

    def judge(urls: pa.Array) -> pa.Array:
        rows = []
        for value in urls:
            text = value.as_py() or ""
            host, path = split_url(text)
            rule = matching_rule(host, path, by_domain)
            n_strict, n_soft = count_terms(text, strict, soft)
            verdict = verdicts[rule] if rule else "block" if n_strict or n_soft >= min_soft else "allow"
            rows.append((host, path, rule, n_strict, n_soft, verdict))
        names = ("host", "path", "rule", "n_strict", "n_soft", "verdict")
        kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * len(names), kinds)], names=list(names))

    schema = "host string, path string, rule string, n_strict long, n_soft long, verdict string"
    return F.arrow_udf(judge, schema)(url)
