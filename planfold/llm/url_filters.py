"""Match URLs against large rule sets, using an inverted index to limit the candidates per URL.

Each rule is indexed by its *rarest literal token*: among the alphanumeric runs that every matching
URL must contain, the one found in the fewest URLs of the corpus. An equi-join on a URL's tokens
finds its candidate rules, and only their regexes are evaluated.

Compiled rules have the columns `rule`, `family`, `verdict`, `priority`, `regex` and `tokens`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planfold.llm.tasks import materialize
from planfold.llm.urls import extract_full_path, extract_host, lower_ascii, extract_path
from planfold.operators.lookups import broadcast_if_small

ALLOW, BLOCK = "allow", "block"
SITE, PATTERN = "site", "pattern"

_TOKEN = "[a-z0-9]++"
# Catch-all token added to every URL, used as the join key for rules without a literal token.
_ANY_URL = ""
_WORD_BOUNDARY = "(?:(?<![a-z0-9])|(?![a-z0-9]))"


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile (`host`, `path`, `verdict`) rows into rules named by their host and path.

    A rule matches its host and all subdomains when the URL's path starts with the rule's path,
    which is case-sensitive and may be null. Site rules take precedence over pattern rules, and
    longer site rules have higher priority.
    """
    host = lower_ascii("host")
    path = F.coalesce("path", F.lit(""))
    regex = F.format_string(
        r"^(?:[^/?#]*\.)?%s(?![^/?#])%s", _escape_regex(host), _escape_regex(path)
    )
    # The path's last token may be just a prefix of the URL's, so require a trailing delimiter.
    literal = F.concat_ws("/", host, lower_ascii(path))
    token_regex = f"{_TOKEN}(?=[^a-z0-9])"
    return sites.where(host.isNotNull()).select(
        F.concat(host, path).alias("rule"),
        F.lit(SITE).alias("family"),
        "verdict",
        (F.length(host) + F.length(path)).alias("priority"),
        regex.alias("regex"),
        F.regexp_extract_all(literal, F.lit(token_regex), 0).alias("tokens"),
    )


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile (`pattern`, `scope`, `verdict`) rows into rules named by their pattern.

    Patterns match case-insensitively within the host (scope 'host') or anywhere after '://' (any
    other scope). `*` matches any text, `^` matches the boundary of an alphanumeric run, and a
    trailing `|` anchors the end. 'allow' patterns are exceptions that override other patterns.
    """
    pattern = lower_ascii("pattern")
    is_host_scope = F.col("scope") == "host"
    wildcard = F.when(is_host_scope, "[^/?#]*?").otherwise(".*?")
    end_anchor = F.when(is_host_scope, "(?![^/?#])").otherwise("(?!.)")
    body = F.replace(_escape_regex(pattern), F.lit(r"\^"), F.lit(_WORD_BOUNDARY))
    body = F.regexp_replace(
        F.replace(body, F.lit(r"\*"), wildcard), r"\\\|\z", end_anchor
    )
    token_regex = f"(?<=[^a-z0-9*]){_TOKEN}(?=[^a-z0-9*])"
    return patterns.where(pattern.isNotNull()).select(
        F.col("pattern").alias("rule"),
        F.lit(PATTERN).alias("family"),
        "verdict",
        F.when(F.col("verdict") == ALLOW, -1).otherwise(-2).alias("priority"),
        F.concat(F.lit("(?is)^"), wildcard, body).alias("regex"),
        F.regexp_extract_all(pattern, F.lit(token_regex), 0).alias("tokens"),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `family` and `verdict` for each row of `pages`.

    The highest-priority matching rule sets the verdict. Ties go to blocking rules, then to the
    name that sorts last. If no rule matches, `rule` and `family` are null and the verdict is
    `default`. A null URL or one without '://' has an empty host and path. Duplicate rows are
    preserved, and other columns are ignored.
    """
    urls = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        F.concat(extract_host("url"), extract_full_path("url")).alias("address"),
    )
    literal_tokens = F.regexp_extract_all(lower_ascii("address"), F.lit(_TOKEN), 0)
    token = F.explode(F.array_union(literal_tokens, F.lit([_ANY_URL])))
    tokens = urls.select("address", token.alias("token"))
    index = materialize(index_rules(rules, tokens.groupBy("token").count()))
    best_matches = (
        tokens.join(broadcast_if_small(index), "token")
        .where(F.regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(F.struct("priority", "verdict", "rule", "family")).alias("winner"))
    )
    return urls.join(materialize(best_matches), "address", "left").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        "winner.family",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_counts: DataFrame) -> DataFrame:
    """Deduplicate rules and index each by its `token` with the lowest `count` in `url_counts`."""
    candidate_tokens = F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(
        F.lit([_ANY_URL])
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rules.withColumn("token", F.explode(candidate_tokens))
        .join(url_counts, "token", "left")
        .groupBy("rule", "family", "verdict", "priority", "regex")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
