"""Main-text extraction by wrapper induction.

A host's pages are aligned to a reference page, whose nodes define the slots. Text that is identical
in a slot on nearly all pages is treated as template text. The container whose slots have the most
variable text is the host's article container. Both are computed with distributed aggregations, so
no task has to load all of a host's pages.

Menus, ads and comments often vary too, so elements marked up as such are removed first.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.llm.columns import apply_arrow_udf, text_or_empty
from moodline.llm.page_outline import UNMATCHED, Block, Outline, Page
from moodline.operators.joins import lookup
from moodline.workspace import materialize

# Boost for likely article text: text inside an article element or next to the headline.
_ANCHOR_WEIGHT = 3
# Weight of a slot's host-level content score relative to its score on a single page.
_WRAPPER_WEIGHT = 4

_SKETCH = pa.struct(
    {
        "layout": pa.string(),
        "outline": pa.string(),
        "blocks": pa.list_(
            pa.struct(
                {
                    "node": pa.int32(),
                    "holder": pa.int32(),
                    "hash": pa.int64(),
                    "weight": pa.int64(),
                    "anchored": pa.bool_(),
                }
            )
        ),
    }
)
_SKETCH_SQL = """
    layout string, outline string,
    blocks array<struct<node: int, holder: int, hash: bigint, weight: bigint, anchored: boolean>>"""


@dataclass(frozen=True)
class InductionConfig:
    """Thresholds for classifying text as part of a template.

    Text inside an article must appear on at least `min_pages + 1` pages, since two articles may
    share a line by chance. Every layout with at least `min_pages` pages gets a wrapper, regardless
    of the host's size.
    """

    min_pages: int = 2
    min_share: float = 0.8


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the article from each (page_id, url, html) row, returning (page_id, url, text).

    `wrappers` is a materialized result of `induce_wrappers`; by default it is induced from `pages`.
    Character references are decoded, whitespace is collapsed, and article blocks are joined with a
    space. Ties between containers go to the first. Pages without a host or wrapper are scored on
    their own text only.

    Null HTML is treated as empty, and pages without an article yield an empty string. IDs are
    passed through, duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    if wrappers is None:
        wrappers = induce_wrappers(pages)
    layout = apply_arrow_udf(_layout_signature_batch, "string", text_or_empty("html"))
    site = F.struct(
        F.coalesce(_extract_host(), F.lit("")).alias("host"), layout.alias("layout")
    )
    keyed_pages = pages.select("page_id", "url", "html", site.alias("site"))
    json_wrappers = wrappers.select(
        F.struct("host", "layout").alias("site"),
        F.to_json(F.struct("reference", "template", "content")).alias("wrapper"),
    )
    text = apply_arrow_udf(
        _extract_text_batch, "string", text_or_empty("html"), F.col("wrapper")
    )
    return lookup(keyed_pages, json_wrappers, "site").select(
        "page_id", "url", text.alias("text")
    )


def induce_wrappers(
    pages: DataFrame, config: InductionConfig = InductionConfig()
) -> DataFrame:
    """Return one (host, layout, reference, template, content) wrapper per host and layout.

    Pages share a layout if their top-level containers have the same labels. `reference` is the
    layout's largest outline, `template` lists the constant (slot, hash) pairs, and `content` maps
    each slot to its mean amount of variable text. Pages with identical text are deduplicated.
    """
    sketch = apply_arrow_udf(_sketch_batch, _SKETCH_SQL, text_or_empty("html"))
    sketches = materialize(
        pages.filter(_extract_host().isNotNull())
        .select(_extract_host().alias("host"), sketch.alias("sketch"))
        .select(
            F.struct("host", "sketch.layout").alias("site"),
            "sketch.outline",
            "sketch.blocks",
        )
        .withColumn("texts", F.xxhash64("blocks.hash"))
        .groupBy("site", "texts")
        .agg(F.min(F.struct("outline", "blocks")).alias("page"))
        .select("site", "page.*")
    )
    references = _select_reference_outlines(sketches, config)
    slots = apply_arrow_udf(
        _align_batch, "array<int>", F.col("outline"), F.col("reference")
    )
    aligned = lookup(sketches, references, "site", "inner").withColumn("slots", slots)
    return materialize(
        _classify_slots(aligned, config)
        .join(references, "site")
        .select("site.host", "site.layout", "reference", "template", "content")
    )


def _extract_host() -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    return F.nullif(F.lower(F.regexp_extract("url", host_pattern, 1)), F.lit(""))


def _select_reference_outlines(
    sketches: DataFrame, config: InductionConfig
) -> DataFrame:
    """Return (site, pages, reference) for layouts with enough pages to infer a template."""
    largest = F.max_by(
        "outline", F.struct(F.regexp_count("outline", F.lit(" ")), "outline")
    )
    return materialize(
        sketches.groupBy("site")
        .agg(F.count("*").alias("pages"), largest.alias("reference"))
        .filter(F.col("pages") >= config.min_pages)
    )


def _classify_slots(aligned: DataFrame, config: InductionConfig) -> DataFrame:
    """Aggregate the blocks of aligned pages by slot, returning (site, template, content)."""
    min_pages = config.min_pages + F.bool_or("anchored").cast("int")
    is_constant = F.count("*") >= F.greatest(
        min_pages, config.min_share * F.col("pages")
    )
    constant = F.col("constant")
    weight = F.col("weight") / F.col("pages")
    slot_stats = (
        aligned.select("site", "pages", "slots", F.inline("blocks"))
        .withColumns(
            {"slot": F.get("slots", "node"), "holder": F.get("slots", "holder")}
        )
        .filter(F.col("slot") != UNMATCHED)
        .groupBy("site", "pages", "holder", "slot", "hash")
        .agg(is_constant.alias("constant"), F.sum("weight").alias("weight"))
        .groupBy("site", "holder", "slot")
        .agg(
            F.collect_list(F.when(constant, F.struct("slot", "hash"))).alias(
                "constants"
            ),
            F.sum(F.when(constant, weight)).alias("fixed"),
            F.sum(F.when(~constant, weight)).alias("varying"),
        )
    )
    # A slot that varies only slightly contains near-duplicate articles, not template text.
    is_near_duplicate = F.coalesce(F.col("fixed") > F.col("varying"), F.lit(False))
    template = F.flatten(F.collect_list(F.when(~is_near_duplicate, F.col("constants"))))
    return (
        slot_stats.groupBy("site", "holder")
        .agg(
            template.alias("template"),
            F.ceil(F.zeroifnull(F.sum("varying"))).alias("varying"),
        )
        .groupBy("site")
        .agg(
            F.sort_array(F.flatten(F.collect_list("template"))).alias("template"),
            F.map_from_entries(F.collect_list(F.struct("holder", "varying"))).alias(
                "content"
            ),
        )
    )


def _sketch_batch(htmls: pa.Array) -> pa.Array:
    return pa.array([_sketch_page(Page(html.as_py())) for html in htmls], _SKETCH)


def _sketch_page(page: Page) -> tuple:
    """Return the compact (layout, outline, blocks) summary needed for wrapper induction."""
    anchors = _find_anchors(page)
    blocks = [
        (
            block.node,
            block.holder,
            block.hash,
            _block_weight(block, anchors),
            block.holder in anchors,
        )
        for block in page.blocks
    ]
    return (
        _layout_signature(page.outline),
        str(page.outline),
        list(dict.fromkeys(blocks)),
    )


def _align_batch(outlines: pa.Array, references: pa.Array) -> pa.Array:
    slots = map(_make_aligner(), outlines.to_pylist(), references.to_pylist())
    return pa.array(slots, pa.list_(pa.int32()))


def _make_aligner() -> Callable[[str, str], list[int]]:
    @lru_cache(maxsize=1_024)
    def align(outline: str, reference: str) -> list[int]:
        return Outline.from_string(outline).align(Outline.from_string(reference))

    return align


def _layout_signature_batch(htmls: pa.Array) -> pa.Array:
    return pa.array(
        [_layout_signature(Page(html.as_py()).outline) for html in htmls], pa.string()
    )


def _extract_text_batch(htmls: pa.Array, wrappers: pa.Array) -> pa.Array:
    align = _make_aligner()
    parse_wrapper = lru_cache(maxsize=1_024)(json.loads)
    empty_wrapper = {"reference": "", "template": [], "content": {}}

    def extract_text(html: pa.Scalar, wrapper_json: pa.Scalar) -> str:
        page = Page(html.as_py())
        wrapper = (
            parse_wrapper(wrapper_json.as_py())
            if wrapper_json.is_valid
            else empty_wrapper
        )
        return _apply_wrapper(
            wrapper, page, align(str(page.outline), wrapper["reference"])
        )

    return pa.array(map(extract_text, htmls, wrappers), pa.string())


def _apply_wrapper(wrapper: dict, page: Page, slots: list[int]) -> str:
    template = {(entry["slot"], entry["hash"]) for entry in wrapper["template"]}
    candidates = [
        block
        for block in page.blocks
        if (slots[block.node], block.hash) not in template
    ]
    scores = [_WRAPPER_WEIGHT * wrapper["content"].get(str(slot), 0) for slot in slots]
    anchors = _find_anchors(page)
    for block in candidates:
        scores[block.holder] += _block_weight(block, anchors)
    article_nodes = _find_article_nodes(page.outline, scores)
    return " ".join(block.text for block in candidates if block.holder in article_nodes)


def _find_article_nodes(outline: Outline, scores: list[int]) -> set[int]:
    """Return the article's containers, given each node's score for variable, non-link text."""
    main_node = scores.index(max(scores))
    if (article := outline.article_around(main_node)) is not None:
        return outline.subtree(article)
    while main_node and _is_repeated_section(outline, main_node):
        main_node = outline.parents[main_node]
    nodes = outline.subtree(main_node)
    parent = outline.parents[main_node]
    if (
        not main_node
        or any(map(outline.holds_headline, nodes))
        or not outline.holds_headline(parent)
    ):
        return nodes
    return {parent}.union(
        *map(outline.subtree, _expand_to_article_siblings(outline, main_node, scores))
    )


def _expand_to_article_siblings(
    outline: Outline, main_node: int, scores: list[int]
) -> list[int]:
    """Return `main_node` and any siblings that also belong to the article, such as a lead.

    A sibling qualifies if it has the same structure or contains variable text. Text in nested
    containers counts only between the headline and the last article part, since comments and
    teasers after an article are nested the same way.
    """
    siblings = outline.children[outline.parents[main_node]]
    shape = outline.shape(main_node)
    parts = [node for node in siblings if scores[node] or outline.shape(node) == shape]
    headline = next(node for node in siblings if outline.tag(node) == "h1")
    body_nodes = (node for node in siblings if headline < node < parts[-1])
    return parts + [
        node for node in body_nodes if any(scores[n] for n in outline.subtree(node))
    ]


def _is_repeated_section(outline: Outline, node: int) -> bool:
    label = outline.labels[node]
    counts = Counter(
        outline.labels[sibling] for sibling in outline.children[outline.parents[node]]
    )
    return counts[label] > 1 and ("." in label or label == "section")


def _layout_signature(outline: Outline) -> str:
    containers = filter(outline.is_container, outline.children[0])
    return " ".join(sorted({outline.labels[node] for node in containers}))


def _find_anchors(page: Page) -> set[int]:
    """Return containers that are in an article element, contain the headline or are next to it."""
    outline = page.outline
    return {
        container
        for container in {block.holder for block in page.blocks}
        if outline.article_around(container) is not None
        or outline.holds_headline(container)
        or (
            outline.parents[container] > 0
            and outline.holds_headline(outline.parents[container])
        )
    }


def _block_weight(block: Block, anchors: set[int]) -> int:
    return block.unlinked_chars * (_ANCHOR_WEIGHT if block.holder in anchors else 1)
