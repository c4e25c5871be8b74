"""Allow or block URLs by pattern rules, using a token index to limit regex evaluation.

Each rule is indexed by one token that every matching URL must contain, choosing the token that is
rarest in the input URLs. Joining on a URL's tokens then yields its candidate rules, so the cost
scales with the number of candidates rather than the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
)

from furrow.llm.tables import ascii_lower, store

# Index key for rules with no whole literal token. If any exist, it is added to every URL.
WILDCARD_TOKEN = ""

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_TOKEN_PATTERN = "[a-z0-9]+"
# In a pattern, an alphanumeric run is a whole token only if non-wildcard characters delimit it.
_WHOLE_TOKEN_PATTERN = f"(?<=[^a-z0-9*]){_TOKEN_PATTERN}(?=[^a-z0-9*])"


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile rows of ``verdict``, ``host`` and ``path`` into rules.

    A site rule matches its host and all subdomains if its path is a prefix of the URL's path. A
    null path is treated as empty. Site rules take precedence over pattern rules.
    """
    host = ascii_lower("host")
    path = coalesce("path", lit(""))
    regex = concat(
        lit(r"\A(?:[^/?#]*\.)?"),
        _escape_regex(host),
        lit(r"(?=[/?#]|\z)"),
        _escape_regex(path),
    )
    return sites.select(
        lit("site").alias("kind"),
        concat(host, path).alias("rule"),
        "verdict",
        regex.alias("regex"),
        _extract_whole_tokens(concat(lit("|"), host, lit("^"), path)).alias("tokens"),
    )


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile rows of ``verdict`` and ``pattern`` into rules that may match anywhere after ``://``.

    In a pattern, ``*`` matches any text and ``^`` matches the end of the URL or one character other
    than a letter, a digit or ``_-.%``. Everything else is literal. Matching ignores ASCII case.
    """
    regex = _escape_regex(col("pattern"), spare=r"*\^")
    regex = replace(regex, lit("^"), lit(r"(?:[^\w.%-]|\z)"))
    regex = regexp_replace(regex, r"\*+", ".*?")
    return patterns.select(
        lit("pattern").alias("kind"),
        col("pattern").alias("rule"),
        "verdict",
        concat(lit("(?is)"), regex).alias("regex"),
        _extract_whole_tokens(col("pattern")).alias("tokens"),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``kind``, ``rule`` and ``verdict`` per row.

    Among matching ``rules``, precedence goes to site rules, then the longest rule, then allow
    rules. If none match, ``kind`` and ``rule`` are null and the verdict is ``default``. The host
    runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased. A URL that
    is null or lacks ``://`` has an empty host and path. Duplicate rows and null ids are classified
    normally, other columns are ignored, and a rule with a null host, pattern or verdict never
    matches. URLs are never truncated, and empty input gives an empty result.
    """
    host, path, suffix = (
        coalesce(regexp_extract("url", _URL_PARTS_PATTERN, group), lit(""))
        for group in (1, 2, 3)
    )
    parsed_urls = pages.select(
        "page_id",
        "url",
        ascii_lower(host).alias("host"),
        path.alias("path"),
        concat(ascii_lower(host), path, suffix).alias("address"),
    )
    tokens = regexp_extract_all(ascii_lower("address"), lit(_TOKEN_PATTERN), 0)
    addresses = parsed_urls.select("address").distinct()
    url_tokens = addresses.withColumn("token", explode(array_distinct(tokens)))
    rule_index = store(index_rules(rules, url_tokens), "url-rules")
    if not rule_index.rows.filter(col("token") == WILDCARD_TOKEN).isEmpty():
        url_tokens = url_tokens.union(
            addresses.withColumn("token", lit(WILDCARD_TOKEN))
        )
    rule_bytes = 96 + octet_length(concat("token", "rule", "verdict", "regex"))

    candidates = url_tokens.join(rule_index.join_side(rule_bytes), "token")
    precedence = "kind = 'site', length(rule), verdict = 'allow'"
    best_matches = (
        candidates.filter(regexp_like("address", "regex"))
        .groupBy(col("address").alias("judged"))
        .agg(expr(f"max(struct({precedence}, kind, rule, verdict)) AS best"))
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    classified = parsed_urls.join(best_matches, expr("address <=> judged"), "left")
    return classified.select(
        "page_id", "url", "host", "path", "best.kind", "best.rule", verdict
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its rarest ``token`` in ``url_tokens``, preferring the longest on ties."""
    rule_columns = ["kind", "rule", "verdict", "regex"]
    rule_tokens = rules.dropna().select(
        *rule_columns, explode_outer("tokens").alias("token")
    )
    with_counts = rule_tokens.fillna({"token": WILDCARD_TOKEN}).join(
        url_tokens.groupBy("token").count(), "token", "left"
    )
    rarest_token = expr(
        "min_by(token, struct(coalesce(count, 0), -length(token), token)) AS token"
    )
    return with_counts.groupBy(*rule_columns).agg(rarest_token)


def _escape_regex(literal: Column, spare: str = "") -> Column:
    return regexp_replace(literal, rf"[\p{{Punct}}&&[^_{spare}]]", r"\\$0")


def _extract_whole_tokens(pattern: Column) -> Column:
    return regexp_extract_all(ascii_lower(pattern), lit(_WHOLE_TOKEN_PATTERN), 0)
