"""URL filtering with allow and block patterns that scales to large rule sets.

Each rule is indexed by its literal token that is least frequent among the URLs. Joining on a URL's
tokens yields a few candidate rules, and only their regular expressions are evaluated.

Patterns follow ad-block filter syntax and are matched against the URL from the host onward:

- a leading ``||`` matches the start of the host or of one of its labels;
- a trailing ``|`` matches the end of the URL;
- ``*`` matches any sequence of characters;
- ``^`` matches a token boundary: one character other than an ASCII letter or digit, or either end;
- everything else is literal, and a backslash escapes ``|``, ``*``, ``^`` or another backslash.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    min_by,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from lossbook.llm.columns import ascii_lower, pack_row_struct, unpack_row_struct
from lossbook.operators.lookup import join_lookup
from lossbook.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Patterns for sites unsuitable for training: gambling, adult content, pill shops, spam, trackers.
BLOCKED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^bets^",
    "^betting^",
    "^adult^",
    "^porn^",
    "^xxx^",
    "^cheap-pills^",
    "^viagra^",
    "^spam^",
    "||ads^",
    "||adserver^",
    "/click?*^affiliate=",
)

_TOKEN = "[a-z0-9]+"
_BOUNDARY = r"(?:[^A-Za-z0-9]|\A|\z)"
_LABEL_START = r"\A(?:[^/?#]*\.)?"

_SPECIAL = r"[\\*^|]"
_PATTERN_PART = rf"\A\|\||\*+|\\?{_SPECIAL}|[^{_SPECIAL}]+"

# Fallback join key for rules without a complete token. It is added to every URL's tokens.
_ANY_URL = ""


def pattern_rules(
    spark: SparkSession, patterns: Iterable[str] = BLOCKED_PATTERNS, action: str = BLOCK
) -> DataFrame:
    """Build case-insensitive rules with a lower priority than any site rule."""
    patterns_df = spark.tvf.explode(lit(list(patterns)).cast("array<string>")).toDF(
        "pattern"
    )
    return patterns_df.select(
        col("pattern").alias("rule"),
        "pattern",
        lit(action).alias("action"),
        lit(0).alias("priority"),
        lit(False).alias("match_case"),
    )


def site_table(spark: SparkSession, sites: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Convert a short list of sites to the DataFrame that :func:`site_rules` expects."""
    rows = array(*[struct(*map(lit, site)) for site in sites])
    return spark.tvf.inline(
        rows.cast("array<struct<action string, host string, path string>>")
    )


def site_rules(sites: DataFrame) -> DataFrame:
    """Rules from rows of ``action``, ``host`` and ``path``, named like ``example.com/en/``.

    A rule fits its host and all subdomains when the URL's path starts with its own, which is
    ``/`` if it is null or empty. Every character is literal. The longest rule wins.
    """
    rule = concat(ascii_lower(col("host")), coalesce(nullif("path", lit("")), lit("/")))
    return sites.select(
        rule.alias("rule"),
        concat(lit("||"), regexp_replace(rule, _SPECIAL, r"\\$0")).alias("pattern"),
        "action",
        length(rule).alias("priority"),
        lit(True).alias("match_case"),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the applied ``rule`` and the ``verdict``.

    ``rules`` has ``rule`` (a name), ``pattern``, ``action``, ``priority`` and ``match_case``. The
    highest-priority match applies, with ties going to ``block``, then to the name that sorts last.
    Rules without a pattern or an action are ignored. A URL that is null or has no ``://`` gets an
    empty host and path. If no rule matches, ``rule`` is null and the verdict is ``default``. URLs
    are deduplicated for matching, but every input row is returned.
    """
    schemeless = regexp_extract(coalesce("url", lit("")), r"(?s)://(.*)", 1)
    host = ascii_lower(regexp_extract(schemeless, "^[^/?#]*", 0))
    packed = pack_row_struct(
        pages, address=concat(host, regexp_extract(schemeless, "(?s)[/?#].*", 0))
    )

    addresses = materialize(packed.select("address").filter("address != ''").distinct())
    tokens = regexp_extract_all(ascii_lower(col("address")), lit(_TOKEN), 0)
    url_tokens = addresses.withColumn(
        "token", explode(array_union(tokens, lit([_ANY_URL])))
    )
    decisions = (
        join_lookup(url_tokens, index_rules(rules, url_tokens), ["token"], "inner")
        .filter(regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max("decision").alias("decision"))
    )
    return unpack_row_struct(
        join_lookup(packed, decisions, ["address"]),
        host=regexp_extract("address", "^[^/?#]*", 0),
        path=regexp_extract("address", "^[^/?#]*([^?#]*)", 1),
        rule=col("decision.rule"),
        verdict=coalesce("decision.action", lit(default)),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule's ``regex`` and ``decision`` by its ``token`` found in the fewest URLs."""
    decision = struct(
        "priority", (col("action") == BLOCK).alias("blocks"), "rule", "action"
    )
    rule_tokens = materialize(
        rules.filter("pattern != '' AND action IS NOT NULL").select(
            _pattern_to_regex(col("pattern"), col("match_case")).alias("regex"),
            decision.alias("decision"),
            explode(_required_tokens(col("pattern"))).alias("token"),
        )
    )
    distinct_rule_tokens = rule_tokens.select("token").distinct()
    occurrences = join_lookup(
        url_tokens.select("token"), distinct_rule_tokens, ["token"], "semi"
    )
    with_counts = join_lookup(
        rule_tokens, occurrences.groupBy("token").count(), ["token"]
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return with_counts.groupBy("regex", "decision").agg(
        min_by("token", sort_key).alias("token")
    )


def _required_tokens(pattern: Column) -> Column:
    """Extract the tokens every match must contain: those not next to a wildcard or unanchored end."""
    delimited_token = f"(?<=[^a-z0-9*]){_TOKEN}(?=[^a-z0-9*])"
    tokens = regexp_extract_all(ascii_lower(pattern), lit(delimited_token), 0)
    return array_union(tokens, lit([_ANY_URL]))


def _pattern_to_regex(pattern: Column, match_case: Column) -> Column:
    parts = regexp_extract_all(pattern, lit(_PATTERN_PART), 0)

    def translate_part(part: Column, index: Column) -> Column:
        return (
            when(part == "||", _LABEL_START)
            .when((part == "|") & (index == size(parts) - 1), r"\z")
            .when(part.startswith("*"), ".*")
            .when(part == "^", _BOUNDARY)
            .when(part.rlike(r"\\."), part)
            .otherwise(regexp_replace(part, r"[\\.+?$|(){}\[\]]", r"\\$0"))
        )

    flags = when(match_case, "(?s)").otherwise("(?si)")
    return concat(flags, array_join(transform(parts, translate_part), ""))
