"""Allow or block pages using a small set of host and path rules and a URL blocklist of any size.

A Bloom filter built from the blocklist rules out nearly all pages without a shuffle. Only possible hits are
shuffled for an exact hash join with the blocklist, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.bloom import MAX_BLOCKS, BloomFilter
from triplake.llm.corpus import ascii_lower, pack_row, text_or_empty, unpack_row
from triplake.scratch import stored_copy

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER = r"^(?:utm_[a-z]+|gclid|fbclid|msclkid|ref)(?:=|\z)"


class UrlRule(NamedTuple):
    """A rule matching URLs on the lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase its ASCII letters."""
    return ascii_lower(F.regexp_extract(url, _HOST_PATH_QUERY, 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, _HOST_PATH_QUERY, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing dot or slash, fragment and tracking parameters,
    and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        url_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    path = F.rtrim(url_path(url), F.lit("/"))
    params = F.split(F.regexp_extract(url, _HOST_PATH_QUERY, 3), "&")
    non_tracking_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER)
    )
    query = F.nullif(F.array_join(F.sort_array(non_tracking_params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` to rows with a ``url``.

    The longest matching rule applies, with ties going to the first. If none matches, a page is blocked when its
    canonical URL equals that of a ``url`` in ``blocklist``. A URL that is null or lacks ``://`` has an empty host and
    path and is never listed. Each input row yields one output row, even with duplicates in either table, and keeps
    all columns except those that the results overwrite. Either table may be empty. ``pages`` is scanned twice.
    """
    url = text_or_empty("url")
    blocked_urls = stored_copy(
        blocklist.select(canonical_url(url).alias("canonical")).dropna().distinct()
    )
    parsed = pack_row(
        pages, host=url_host(url), path=url_path(url), canonical=canonical_url(url)
    )
    probed = BloomFilter.of(blocked_urls, "canonical", max_blocks).probe(
        parsed, "canonical"
    )
    blocklist_lookup = blocked_urls.withColumn("confirmed", F.lit(True)).hint(
        "shuffle_hash"
    )
    checked_hits = probed.filter("possible_hit").join(
        blocklist_lookup, "canonical", "left"
    )
    all_pages = checked_hits.unionByName(
        probed.filter(~F.col("possible_hit")), allowMissingColumns=True
    )

    host = F.col("host")
    path = F.col("path")
    is_listed = F.col("confirmed").isNotNull()
    all_pages = all_pages.withColumn("rule", _longest_matching_rule(rules, host, path))
    verdict = F.coalesce("rule.verdict", F.when(is_listed, "block").otherwise("allow"))
    return unpack_row(
        all_pages,
        host=host,
        path=path,
        rule=F.col("rule.name"),
        listed=is_listed,
        verdict=verdict,
    )


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )
