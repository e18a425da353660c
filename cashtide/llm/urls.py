"""Match URLs against allow and block rules using a sort-merge range join.

With its labels reversed, a host is prefixed by the key of every domain it belongs to: ``org.example.www.``
starts with ``org.example.`` and ``org.``. Keys sharing a prefix form an interval, and these intervals are
either nested or disjoint. Rules and URLs are therefore sorted together, and a sweep line pushes each rule at
the start of its interval and pops it at the end. A URL matches the rules on the stack at its position.

One sweep finds each host's enclosing domains that have rules; a second finds the longest path rule in each.
Only built-in functions are used. Neither side is broadcast, and a skewed host is spread over many tasks.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.operators.joins import lookup
from cashtide.operators.ordering import assign_slices

RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH = literal(r"://([^/?#]*)([^?#]*)")
# Sort order of events with the same key. A prefix's interval ends at the prefix plus a byte that UTF-8 never uses.
_PUSH, _PROBE, _POP = 0, 1, 2
_MAX_STRING_SENTINEL = "X'FF'"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased; the path
    continues to ``?`` or ``#``. ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule (host plus path) takes precedence,
    with ties broken by the longer host. A rule listed with both verdicts resolves to ``block``.
    ``rule`` is the selected rule's host and path, or null where the ``default`` verdict applies.

    A URL that is null or lacks ``://`` has an empty host and path. A rule without a host, or with a
    verdict other than ``allow`` or ``block``, is ignored; one without a path matches every path. Each input
    row is returned exactly once, regardless of length or duplicates, and empty input gives empty output.
    Existing columns with one of the four output names are replaced; all others are preserved.
    """
    if default not in ("allow", "block"):
        raise ValueError("The default verdict must be 'allow' or 'block'")
    parsed = pages.selectExpr(
        "struct(*) AS page",
        f"{_lowercase_ascii(_extract_url_part(1))} AS host",
        f"{_extract_url_part(2)} AS path",
    )
    best_rules = _find_best_rules(
        parsed.select("host", "path").distinct(), _normalize_rules(rules)
    )
    output_exprs = {
        "host": "host",
        "path": "path",
        "rule": "best.rule",
        "verdict": f"coalesce(best.verdict, '{default}')",
    }
    page = F.col("page")
    for name, expr in output_exprs.items():
        page = page.withField(name, F.expr(expr))
    return (
        lookup(parsed, best_rules, ["host", "path"])
        .select(page.alias("page"))
        .select("page.*")
    )


def match_prefixes(
    probes: DataFrame, prefixes: DataFrame, innermost: bool = False
) -> DataFrame:
    """Join each ``probe`` to the ``value`` of every prefix of its ``key``, or only the longest if ``innermost``.

    ``probes`` has ``key`` and ``probe``; ``prefixes`` has a unique ``key`` and a non-null ``value``.

    The sorted events are partitioned into slices that are swept in parallel. A prefix is pushed again at
    the start of each slice it overlaps, so every slice starts with the correct stack. The stack height
    is a running sum, and the value at each level is that of the last prefix pushed to it.
    """
    endpoints_expr = f"stack(2, binary(key), {_PUSH}, concat(binary(key), {_MAX_STRING_SENTINEL}), {_POP}) AS (key, event)"
    events = prefixes.selectExpr(
        endpoints_expr, "binary(key) AS prefix", "value"
    ).unionByName(
        probes.selectExpr("binary(key) AS key", f"{_PROBE} AS event", "probe"),
        allowMissingColumns=True,
    )
    events = assign_slices(
        derive(events, tie="xxhash64(probe)"), [], ["key", "event", "tie"]
    )
    push_events = (
        events.where(f"event != {_PROBE}")
        .groupBy("prefix", "value")
        .agg(*aliased_columns(slices="sequence(min(slice), max(slice))"))
        .selectExpr(
            "prefix AS key", f"{_PUSH} AS event", "value", "explode(slices) AS slice"
        )
    )
    probe_and_pop_events = events.where(f"event != {_PUSH}").select(
        "key", "event", "probe", "slice"
    )
    running_window = "ORDER BY key, event ROWS UNBOUNDED PRECEDING"
    lowest_level = "height" if innermost else f"IF(event = {_PROBE}, 1, height)"
    return (
        push_events.unionByName(probe_and_pop_events, allowMissingColumns=True)
        .transform(
            derive,
            height=f"sum({_PROBE} - event) OVER (PARTITION BY slice {running_window})",
        )
        .where(f"height > 0 AND event != {_POP}")
        .transform(derive, level=f"explode(sequence({lowest_level}, height))")
        .transform(
            derive,
            value=f"last(value, true) OVER (PARTITION BY slice, level {running_window})",
        )
        .where(f"event = {_PROBE}")
        .select("probe", "value")
    )


def _find_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence rule, as ``best``, for each host and path that matches any rule."""
    domain_matches = match_prefixes(
        urls.selectExpr(
            f"{_reverse_host('host')} AS key", "struct(host, path) AS probe"
        ),
        rules.selectExpr("domain AS key", "domain AS value").distinct(),
    )
    precedence = "struct(length(host || path) AS size, length(host) AS host_size, host || path AS rule, verdict)"
    path_matches = match_prefixes(
        domain_matches.selectExpr("value || '/' || probe.path AS key", "probe"),
        rules.selectExpr("domain || '/' || path AS key", f"{precedence} AS value"),
        innermost=True,
    )
    return path_matches.groupBy("probe.host", "probe.path").agg(
        *aliased_columns(best="max(value)")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.where(
            "host != '' AND NOT contains(host, '/') AND verdict IN ('allow', 'block')"
        )
        .selectExpr(
            f"{_lowercase_ascii('host')} AS host",
            "coalesce(path, '') AS path",
            "verdict",
        )
        .groupBy("host", "path")
        .agg(
            *aliased_columns(verdict="IF(bool_or(verdict = 'block'), 'block', 'allow')")
        )
        .transform(derive, domain=_reverse_host("host"))
    )


def _extract_url_part(group: int) -> str:
    return f"coalesce(regexp_extract(url, {_HOST_AND_PATH}, {group}), '')"


def _lowercase_ascii(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _reverse_host(host: str) -> str:
    return f"array_join(reverse(split({host}, '[.]')), '.') || '.'"
