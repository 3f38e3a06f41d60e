"""Judging URLs by pattern rules without trying every rule on every URL.

Each rule is a regular expression with literal tokens that any matching URL
contains. A rule is filed under the one of its tokens that is rarest in the
URLs at hand; the tokens of a URL fetch the rules filed under them, and only
those run their expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm.textcols import ascii_lower

BLOCK, ALLOW = "block", "allow"

_TOKEN_GAP = "[^a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs that match ``pattern``; of several, the highest rank wins."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int
    listed: bool


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host with its subdomains and the paths below it, such as ``example.org/fr/``."""
    host, slash, path = site.partition("/")
    tokens = tuple(t for t in re.split(_TOKEN_GAP, host.lower()) if t)
    pattern = rf"^(?:[^/?#]*\.)?{re.escape(host.lower())}{re.escape(slash + path)}"
    return UrlRule(site, verdict, pattern, tokens, len(site), True)


def word_rule(word: str, verdict: str = BLOCK) -> UrlRule:
    """A rule for URLs with a word, in letters and digits, in their host or path; site rules win."""
    return UrlRule(word, verdict, rf"(?i)(?:^|[^a-z0-9]){re.escape(word)}(?:[^a-z0-9]|$)",
                   (word.lower(),), 0, False)


# Words of sites without use as training text, in their host or path.
SPAM_WORDS = {
    "betting": "casino poker sportsbook",
    "pharmacy": "viagra cialis levitra kamagra",
    "adult": "porn porno xxx escort hentai camgirl milf",
    "advertising": "adserver adclick popunder",
    "link farms": "backlink",
    "piracy": "torrent warez keygen",
}

# Words that tell only in a host: pages of other sites may well be about them.
SPAM_HOST_WORDS = {
    "betting": "bet betting bettor bookie bookmaker gamble gambler gambling wager jackpot lotto "
               "lottery roulette blackjack baccarat bingo slot wette wetten sportwetten lotterie "
               "apuesta tragamonedas ruleta",
    "pharmacy": "pill pharmacy pharma drugstore med medication painkiller steroid sildenafil "
                "tadalafil tramadol xanax valium phentermine apotheke apotheken pille pillen "
                "pharmacie pilule farmacia pastilla",
    "adult": "adult sex sexy nude erotic erotica erotik fetish webcam stripper swinger hookup "
             "nsfw sexe sexo",
    "advertising": "ad advert advertising advertisement adnetwork adservice banner popup affiliate "
                   "tracker tracking analytics telemetry clickbait werbung publicite publicidad",
    "link farms": "spam spammer linkbuilding",
}

# Hosts with one of these words are about the subject rather than in the trade.
SERIOUS_WORDS = ("ac edu gov mil anti university college school academy institute library museum "
                 "journal education learning literacy research science history society")

# Words that sellers write together with the words above, as in one long word.
TRADE_WORDS = "best buy cheap club discount free live my online shop store top win world"

# Pairs of words of which neither tells anything alone.
SPAM_PAIRS = {
    "advertising": ("click link mail pixel user visitor", "track"),
    "link farms": ("article click content link seo traffic", "farm exchange network wheel"),
}


def plural(word: str) -> str:
    if re.search("[^aeiou]y$", word):
        return word[:-1] + "ies"
    return word + ("es" if re.search("(?:[sxz]|[cs]h)$", word) else "s")


def host_rule(*words: str) -> UrlRule:
    """A rule that blocks hosts with ``words`` next to each other, unless a serious word is there."""
    serious = "|".join(SERIOUS_WORDS.split())
    # two letters at the end of a host are a country
    end = "[.-]" if len(words[-1]) == 2 else "(?:[^a-z0-9]|$)"
    pattern = (rf"(?i)^(?!(?:[^/]*[^a-z0-9/])?(?:{serious})(?:[^a-z0-9]|$))"
               rf"(?:[^/]*[^a-z0-9/])?{'[^a-z0-9/]+'.join(words)}{end}")
    return UrlRule(" ".join(words), BLOCK, pattern, words, 0, False)


def spam_rules() -> list[UrlRule]:
    """Rules against betting, pharmacy, adult, advertising and pirate sites and link farms.

    Each word counts in the singular and the plural, and in a host also when
    written together with a word of the trade, such as ``onlinebingo``.
    """
    def forms(lists: Iterable[str]) -> list[str]:
        return sorted({form for words in lists for word in words.split()
                       for form in (word, plural(word))})

    anywhere, in_host = forms(SPAM_WORDS.values()), forms(SPAM_HOST_WORDS.values())
    trade = TRADE_WORDS.split()
    joined = {pair for word in anywhere + in_host if len(word) > 2 for more in trade
              for pair in (more + word, word + more)}
    pairs = [(first, second) for firsts, seconds in SPAM_PAIRS.values()
             for first in forms([firsts]) for second in forms([seconds])]
    joined |= {first + second for first, second in pairs}
    return [*map(word_rule, anywhere), *map(host_rule, in_host), *map(host_rule, sorted(joined)),
            *(host_rule(*pair) for pair in pairs)]


def host_of(url: Column) -> Column:
    """The host in lower case: after ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Per row of ``pages``: id, host, path, ``rule`` and ``verdict``.

    ``rule`` names the listed rule that decided, else it is null. URLs that no
    rule matches are allowed; a null URL, or one without ``://``, has an empty
    host and path. Repeated rows are judged each. Other columns are ignored.
    """
    url = F.col(url_col)
    urls = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"),
                        path_of(url).alias("path"))
    site = F.concat("host", "path")
    tokens = urls.withColumn("row", F.monotonically_increasing_id()).withColumn(
        "token", F.explode(F.array_distinct(F.split(F.lower(site), _TOKEN_GAP))))
    index = _index(pages.sparkSession, list(rules), tokens)
    tried = tokens.join(F.broadcast(index), "token", "left") \
        .withColumn("fits", F.expr("concat(host, path) rlike pattern"))
    best = F.max(F.when(F.col("fits"), F.struct("rank", "listed", "name", "verdict"))).alias("best")
    judged = tried.groupBy("row", "id", "host", "path").agg(best)
    return judged.select(F.col("id").alias(id_col), "host", "path",
                         F.when(F.col("best.listed"), F.col("best.name")).alias("rule"),
                         F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict"))


def _index(spark: SparkSession, rules: list[UrlRule], tokens: DataFrame) -> DataFrame:
    """The rules, each with its token that the fewest URLs contain; as small as the rule list."""
    known = sorted({t for rule in rules for t in rule.tokens})
    wanted = spark.createDataFrame([(t,) for t in known], "token string")
    found = dict(tokens.join(F.broadcast(wanted), "token", "left_semi")
                 .groupBy("token").count().collect())
    rows = [(min(rule.tokens, key=lambda t: (found.get(t, 0), t)), rule.name, rule.verdict,
             rule.pattern, rule.rank, rule.listed) for rule in rules]
    return spark.createDataFrame(
        rows, "token string, name string, verdict string, pattern string, rank int, listed boolean")
