"""Apply URL allow and block rules and propagate them to every alias of a page.

Redirects and canonical links identify two URLs as the same page. The connected components of those links are the alias
classes. Blocking one member blocks the whole class unless an explicit allow rule overrides it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomine.errors import InvalidInputError
from ludomine.llm.components import find_component_roots
from ludomine.llm.storage import checkpoint, materialise_lookup
from ludomine.llm.urls import canonical_url, extract_host, lower_ascii, extract_path

ALLOW, BLOCK = "allow", "block"

# Comments and scripts also match, but with an empty capture group, so that tags inside them are skipped.
_ALIAS_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"|((?:link\b(?=[^<>]*canonical)|meta\b(?=[^<>]*refresh))[^<>]*)>)"
)
_ATTRIBUTE = re.compile(r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""")
_REFRESH_TARGET = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Extract (`url`, `target`) links from the canonical links and meta refresh redirects in each page's `html`.

    Relative targets are resolved against the page's URL. Null, malformed and commented-out targets are skipped.
    """
    tags = F.array_remove(
        F.regexp_extract_all(F.col("html").cast("string"), F.lit(_ALIAS_TAG), 1), ""
    )
    page_tags = pages.select(
        F.col("url").cast("string"), F.explode_outer(tags).alias("tag")
    ).dropna()

    def extract_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = pa.array(
                list(
                    map(
                        _extract_alias_target,
                        batch["url"].to_pylist(),
                        batch["tag"].to_pylist(),
                    )
                ),
                pa.string(),
            )
            yield pa.record_batch({"url": batch["url"], "target": targets}).drop_null()

    return page_tags.mapInArrow(extract_links, "url string, target string")


def classify_pages(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns one row per row of `pages`: `page_id`, `host`, `path`, `rule`, `verdict`, `alias_class` and `inherited_rule`.

    `rules` has `verdict`, `host` and `path`. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest match takes precedence, and ties resolve to allow. `aliases` has (`url`, `target`) links,
    whose endpoints need not appear in `pages`.

    A page that matches a rule directly gets that verdict. Any other page is blocked if some alias matches a block rule
    and none matches an allow rule, and is allowed otherwise; `inherited_rule` is the alias's rule that was applied.
    `alias_class` is the smallest canonical URL in the class. A null or malformed URL has no class, and links to one are
    ignored. Duplicate links and rules count once, other columns are ignored, and empty `pages` returns no rows.
    """
    pages = pages.select(
        "page_id", F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url")
    )
    aliases = checkpoint(
        aliases.select(
            F.col("url").cast("string"), F.col("target").cast("string")
        ).dropna()
    )
    alias_urls = aliases.select(F.explode(F.array("url", "target")).alias("url"))
    url_rules = _match_rules(pages.select("url").union(alias_urls).distinct(), rules)

    edges = aliases.select(
        canonical_url(F.col("url")).alias("a"),
        canonical_url(F.col("target")).alias("b"),
    )
    components = find_component_roots(checkpoint(edges)).hint("merge")
    url_classes = url_rules.withColumn("node", canonical_url(F.col("url"))).join(
        components, "node", "left"
    )
    url_classes = checkpoint(
        url_classes.select(
            "url", "own", F.coalesce("root", "node").alias("alias_class")
        )
    )
    # 'allow' sorts before 'block', so the minimum is an allow rule if the class has any.
    class_rules = (
        url_classes.filter("own IS NOT NULL")
        .groupBy("alias_class")
        .agg(F.min("own").alias("shared"))
    )
    verdicts = materialise_lookup(
        url_classes.join(materialise_lookup(class_rules), "alias_class", "left")
    )

    return pages.join(verdicts, "url").select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        "own.rule",
        F.coalesce("own.verdict", "shared.verdict", F.lit(ALLOW)).alias("verdict"),
        "alias_class",
        F.when(F.isnull("own"), F.col("shared.rule")).alias("inherited_rule"),
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct `url` with its best-matching (`verdict`, `rule`) in `own`, or null if none matches."""
    rules, max_labels = _prepare_rules(rules)
    url_parts = urls.select(
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    suffixes = F.array(
        *(
            F.substring_index("host", ".", -n_labels)
            for n_labels in range(1, max_labels + 1)
        )
    )
    domains = url_parts.select(
        "url", "path", F.explode(F.array_distinct(suffixes)).alias("domain")
    )
    join_condition = (F.col("domain") == F.col("rule_host")) & F.col("path").startswith(
        F.col("rule_path")
    )
    rule = F.concat("rule_host", "rule_path")
    matched_rule = F.struct("verdict", rule.alias("rule")).alias("own")
    sort_key = F.when(
        F.col("verdict").isNotNull(), F.struct(-F.length(rule), matched_rule)
    )
    return (
        domains.join(rules, join_condition, "left")
        .groupBy("url")
        .agg(F.min(sort_key)["own"].alias("own"))
    )


def _prepare_rules(rules: DataFrame) -> tuple[DataFrame, int]:
    """Validate and normalise the rules for joining. Also return the maximum number of labels in any rule's host."""
    is_valid = F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    n_labels = F.regexp_count("host", F.lit(r"\.")) + 1
    n_invalid, max_labels = rules.agg(
        F.count("*") - F.count_if(is_valid), F.max(n_labels)
    ).first()
    if n_invalid:
        raise InvalidInputError(
            f"{n_invalid} rules lack a host or a verdict of '{ALLOW}' or '{BLOCK}'."
        )
    host = lower_ascii(F.col("host")).alias("rule_host")
    path = F.coalesce("path", F.lit("")).alias("rule_path")
    return materialise_lookup(rules.select("verdict", host, path)), max_labels or 1


def _extract_alias_target(url: str, tag: str) -> str | None:
    matches = reversed(_ATTRIBUTE.findall(tag))
    attributes = {
        name.lower(): html.unescape("".join(values)) for name, *values in matches
    }
    target = ""
    if "canonical" in attributes.get("rel", "").lower().split():
        target = attributes.get("href", "")
    elif attributes.get("http-equiv", "").lower() == "refresh":
        refresh_match = _REFRESH_TARGET.match(attributes.get("content", ""))
        target = refresh_match[1] if refresh_match else ""
    if target := target.strip():
        with suppress(ValueError):
            return urljoin(url, target)
    return None
