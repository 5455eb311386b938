"""Extract the main content of web pages using wrapper induction.

1. Reduce each page to an outline: its tree of blocks, with each text replaced by a hash.
2. Align each host's distinct outlines with a pivot, the smallest outline of their layout.
3. Aggregate the alignments to determine, for each pivot node, whether its text is constant
   (and therefore part of the template) or how much it varies.
4. Extract the slot with the variable text from each page, excluding any template text within it.

No task has to hold all of a host's pages: pivots and wrappers are attached by joins that Spark can
split on skew. Induction shuffles only outlines. The HTML is shuffled at most once, to join with
its host's wrappers, and not at all if they are small enough for Spark to broadcast.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from bipush.llm import dom
from bipush.llm.frames import (
    Columns,
    Store,
    map_batches,
    map_texts,
    build_schema,
    store,
    sanitize_text,
    workspace,
)
from bipush.llm.wrappers import (
    Block,
    Slot,
    Wrapper,
    layout_of,
    build_outline,
    find_rotating_labels,
)
from bipush.operators.lookups import as_lookup

# Minimum count and fraction of a host's distinct pages for a layout to get its own wrapper.
MIN_LAYOUT_PAGES = 5
MIN_LAYOUT_SHARE = 0.05

_HOST = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)"


def extract_articles(pages: DataFrame) -> DataFrame:
    """Extract the article text from each page's full ``html``, removing boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Pages with a rare layout use the wrapper of their host's most common layout.
    Duplicate pages count once, so their article isn't mistaken for template text. A page with no
    host, or the only page of its host, is extracted from its own structure alone.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` for every input row, including duplicates
    and null ids. Null or empty HTML yields an empty string. Other columns are ignored, and empty
    input yields an empty DataFrame.
    """
    host = nullif(lower(regexp_extract("url", _HOST, 1)), lit(""))
    html = sanitize_text("html")
    host_key = xxhash64(coalesce(host, html))
    keyed_pages = pages.select(
        "page_id", "url", html.alias("html"), host_key.alias("host")
    )
    with workspace(pages.sparkSession, "wrappers") as checkpoint:
        wrappers = store(_induce_wrappers(keyed_pages, checkpoint))
    schema = build_schema(*keyed_pages.schema[:2], "text string, n_chars bigint")
    return map_batches(
        keyed_pages.join(wrappers, "host"), _extract_article_batch, schema, "html"
    )


def _induce_wrappers(pages: DataFrame, checkpoint: Store) -> DataFrame:
    """Return each ``host`` with a short JSON array of ``wrappers``, most common layout first."""
    page_outlines = map_texts(
        pages, _compute_outlines, "layout bigint, outline string", ["host"], "html"
    )
    outlines = checkpoint(page_outlines.distinct())
    pivots = checkpoint(_select_pivots(outlines))
    schema = build_schema("wrapper bigint, node int, text bigint, weight bigint")
    aligned_nodes = map_batches(
        outlines.join(pivots, ["host", "layout"]), _align_to_pivots, schema, "outline"
    )
    wrapper = struct("is_commonest", "layout", "pivot", "n_pages", "slots")
    return (
        pivots.filter("has_own")
        .join(_slots(aligned_nodes), "wrapper")
        .groupBy("host")
        .agg(to_json(sort_array(collect_list(wrapper), asc=False)).alias("wrappers"))
    )


def _select_pivots(outlines: DataFrame) -> DataFrame:
    """Select the alignment ``pivot`` and ``wrapper`` id for each ``host`` and ``layout``."""
    smallest_outline = F.min(struct(length("outline"), "outline"))["outline"].alias(
        "pivot"
    )
    layout_stats = struct(count("*").alias("n_pages"), smallest_outline).alias("own")
    layouts = outlines.groupBy("host", "layout").agg(layout_stats)
    min_pages = greatest(F.sum("own.n_pages") * MIN_LAYOUT_SHARE, lit(MIN_LAYOUT_PAGES))
    hosts = layouts.groupBy("host").agg(
        F.max("own").alias("commonest"), min_pages.alias("needed")
    )
    is_most_common = col("own") == col("commonest")
    has_own_wrapper = is_most_common | (col("own.n_pages") >= col("needed"))
    pivot = when(has_own_wrapper, col("own.pivot")).otherwise(col("commonest.pivot"))
    return layouts.join(as_lookup(hosts), "host").select(
        "host",
        "layout",
        pivot.alias("pivot"),
        xxhash64("host", pivot).alias("wrapper"),
        has_own_wrapper.alias("has_own"),
        is_most_common.alias("is_commonest"),
    )


def _slots(aligned_nodes: DataFrame) -> DataFrame:
    """Aggregate ``n_pages`` and ``slots`` per ``wrapper``, with at most one slot per pivot node."""
    weight = F.sum("weight").alias("weight")
    has_text = col("text") != 0
    slot = struct("node", "weight", "commonest", "n_filled", "n_recurring")
    slots = sort_array(collect_list(slot))
    return (
        aligned_nodes.groupBy("wrapper", "node", "text")
        .agg(count("*").alias("support"), weight)
        .groupBy("wrapper", "node")
        .agg(
            weight,
            F.max(when(has_text, struct("support", "text", "weight"))).alias(
                "commonest"
            ),
            F.sum(when(has_text & (col("support") > 1), col("support"))).alias(
                "n_recurring"
            ),
            F.sum("support").alias("n_filled"),
        )
        .groupBy("wrapper")
        .agg(F.max("n_filled").alias("n_pages"), slots.alias("slots"))
    )


def _compute_outlines(pages: list[str]) -> Columns:
    trees = [build_outline(dom.parse_html(page)) for page in pages]
    outlines = [json.dumps(tree, separators=",:") for tree in trees]
    return {"layout": list(map(layout_of, trees)), "outline": outlines}


def _parse_outline(outline_json: str) -> list[Block]:
    return list(map(Block._make, json.loads(outline_json)))


def _align_to_pivots(batch: pa.RecordBatch) -> Columns:
    """Return each page's text and weight per pivot node, rolling unmatched weight up to parents."""
    rows = []
    for page in batch.select(["wrapper", "outline", "pivot"]).to_pylist():
        blocks = _parse_outline(page["outline"])
        alignment = dom.align(blocks, _parse_outline(page["pivot"]))
        weights = [block.weight for block in blocks]
        for idx in range(len(blocks) - 1, 0, -1):
            if idx not in alignment:
                weights[blocks[idx].parent] += weights[idx]
        for idx, pivot_idx in alignment.items():
            rows.append((page["wrapper"], pivot_idx, blocks[idx].text, weights[idx]))
    return dict(zip(("wrapper", "node", "text", "weight"), zip(*rows)))


def _extract_article_batch(batch: pa.RecordBatch) -> Columns:
    texts = list(
        map(
            _extract_article_text,
            batch["html"].to_pylist(),
            batch["wrappers"].to_pylist(),
        )
    )
    passthrough_columns = {name: batch[name] for name in ("page_id", "url")}
    return {**passthrough_columns, "text": texts, "n_chars": list(map(len, texts))}


def _extract_article_text(page: str, wrappers_json: str) -> str:
    nodes = dom.parse_html(page)
    wrappers = _parse_wrappers_by_layout(wrappers_json)
    outline = build_outline(nodes)
    wrapper = wrappers.get(layout_of(outline), next(iter(wrappers.values())))
    return "\n".join(nodes[idx].text for idx in wrapper.article(outline))


@lru_cache(maxsize=128)
def _parse_wrappers_by_layout(wrappers_json: str) -> dict[int, Wrapper]:
    args_by_layout = {}
    for record in json.loads(wrappers_json):
        slots = {
            slot["node"]: _build_slot(slot, record["n_pages"])
            for slot in record["slots"]
        }
        args_by_layout[record["layout"]] = (
            _parse_outline(record["pivot"]),
            slots,
            record["n_pages"],
        )
    rotating_labels = set().union(
        *(
            find_rotating_labels(pivot, slots)
            for pivot, slots, _ in args_by_layout.values()
        )
    )
    return {
        layout: Wrapper(*args, rotating_labels)
        for layout, args in args_by_layout.items()
    }


def _build_slot(stats: dict, n_pages: int) -> Slot:
    most_common = stats.get("commonest")
    weight = stats["weight"]
    slot = Slot(
        weight / n_pages, None, 0, stats["n_filled"], stats.get("n_recurring", 0)
    )
    if not most_common or most_common["support"] <= max(n_pages / 2, 1):
        return slot
    variable_weight = (weight - most_common["weight"]) / n_pages
    return slot._replace(
        weight=variable_weight,
        constant=most_common["text"],
        support=most_common["support"],
    )
