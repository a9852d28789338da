"""Extract the main text of web pages by removing site template boilerplate.

Each block of a page is hashed together with its descendants. A subtree that recurs on many pages
of the same host is treated as part of the template and removed. Ads and reader comments vary
between pages, and small hosts have too few pages to compare, so elements that the markup itself
identifies as boilerplate are also removed.

Large hosts have several templates, so subtrees are also counted per section: the pages that share
a top-level folder, declared language and article position.

Pages are parsed twice, once to count subtrees and once to remove them, so that only digests are
shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    when,
    zeroifnull,
)

from claimsift.llm import page_outline
from claimsift.llm.joins import broadcast_if_small
from claimsift.llm.page_outline import Outline
from claimsift.llm.tasks import derive_columns, register_pickle_by_value
from claimsift.operators.keyed import join_on
from claimsift.sources.scratch import materialize

register_pickle_by_value(page_outline)

# Sentinel digest emitted once per page to count total pages. Subtree digests are never negative.
_ANY_PAGE = -1


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count and share of a host's or section's distinct pages containing a subtree."""

    pages: int
    share: float

    def is_met(self) -> Column:
        return col("pages") >= greatest(lit(self.pages), self.share * col("all_pages"))


AROUND_ARTICLE_THRESHOLD = RecurrenceThreshold(pages=3, share=0.1)
# Articles can legitimately share lines, so removing article content requires a higher threshold.
IN_ARTICLE_THRESHOLD = RecurrenceThreshold(pages=5, share=0.8)


def extract_host(url: Column) -> Column:
    """Return the lowercase hostname without user info or port, or null if the URL has no host."""
    authority_pattern = (
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return nullif(lower(regexp_extract(url, authority_pattern, 1)), lit(""))


def _extract_folder(url: Column) -> Column:
    """Return the top-level folder of the URL path, or an empty string if there is none."""
    return regexp_extract(url, r"^[^/?#]*//[^/?#]*/([^/?#]*)/", 1)


def _select_with_url_parts(pages: DataFrame, *columns: str) -> DataFrame:
    url = col("url")
    return pages.select(
        extract_host(url).alias("host"), _extract_folder(url).alias("folder"), *columns
    )


def learn_templates(
    pages: DataFrame,
    around_threshold: RecurrenceThreshold = AROUND_ARTICLE_THRESHOLD,
    inside_threshold: RecurrenceThreshold = IN_ARTICLE_THRESHOLD,
) -> DataFrame:
    """Return ``around_article`` and ``in_article`` template digests per ``host`` and ``folder``.

    A null folder applies to the whole host. Folder-level digests are XORed with the hash of the
    layout they recur in, so they only match pages in that section.

    Duplicates of an article count as one page, so they are not mistaken for a template. Per layout,
    each list's size is bounded by the average subtree count per page divided by the share.
    """

    def compute_digests(html: str | None) -> tuple:
        outline = Outline(html)
        subtree_digests = {subtree.digest for subtree in outline.subtrees()}
        return outline.article_digest(), outline.layout(), [_ANY_PAGE, *subtree_digests]

    pages_with_host = _select_with_url_parts(pages, "html").dropna()
    scope_keys = ("host", "folder", "layout")
    section_and_host = array(struct("folder", "layout"), lit(None))
    counts = materialize(
        derive_columns(
            pages_with_host,
            compute_digests,
            ["html"],
            "article bigint, layout bigint, digests array<bigint>",
        )
        .select("host", inline(section_and_host), "article", "digests")
        .select(*scope_keys, "article", explode("digests").alias("digest"))
        .groupBy(*scope_keys, "digest")
        .agg(count_distinct("article").alias("pages"))
        .filter(col("pages") >= min(around_threshold.pages, inside_threshold.pages)),
        "subtrees",
    )
    is_total = col("digest") == _ANY_PAGE
    totals = counts.filter(is_total).select(
        *scope_keys, col("pages").alias("all_pages")
    )
    return (
        join_on(counts.filter(~is_total), totals, scope_keys, nulls_match=True)
        .filter(around_threshold.is_met() | inside_threshold.is_met())
        .withColumn("digest", col("digest").bitwiseXOR(zeroifnull("layout")))
        .groupBy("host", "folder")
        .agg(
            collect_list(when(around_threshold.is_met(), col("digest"))).alias(
                "around_article"
            ),
            collect_list(when(inside_threshold.is_met(), col("digest"))).alias(
                "in_article"
            ),
        )
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract ``text`` (one block per line) and ``n_chars`` from ``pages(page_id, url, html)``.

    ``n_template_subtrees`` counts the recurring subtrees removed. If ``templates`` is omitted,
    templates are learned from the input pages.

    Null pages and pages with no main text produce an empty string. Pages without a host are cleaned
    using only their markup. Duplicate rows are preserved, and empty input produces empty output.
    """

    def remove_boilerplate(html: str | None, *digest_lists: list | None) -> tuple:
        outline = Outline(html)
        host_around, host_inside, section_around, section_inside = (
            set(digests or ()) for digests in digest_lists
        )
        article_subtrees = outline.touching_article()
        layout = outline.layout()
        template_subtrees = [
            subtree
            for subtree in outline.subtrees()
            if subtree.digest
            in (host_inside if subtree in article_subtrees else host_around)
            or subtree.digest ^ layout
            in (section_inside if subtree in article_subtrees else section_around)
        ]
        text = outline.text(without=template_subtrees)
        return text, len(text), len(template_subtrees)

    template_lookup = broadcast_if_small(
        learn_templates(pages) if templates is None else templates, "templates"
    )
    section_renames = {
        "around_article": "section_around",
        "in_article": "section_inside",
    }
    host_templates = template_lookup.filter(col("folder").isNull()).drop("folder")
    with_host_templates = join_on(
        _select_with_url_parts(pages, "page_id", "url", "html"),
        host_templates,
        ["host"],
        "left",
    )
    with_all_templates = join_on(
        with_host_templates,
        template_lookup.withColumnsRenamed(section_renames),
        ["host", "folder"],
        "left",
    )
    return derive_columns(
        with_all_templates.drop("host", "folder"),
        remove_boilerplate,
        ["html", *section_renames, *section_renames.values()],
        "text string, n_chars bigint, n_template_subtrees bigint",
    )
