"""Extract the main text of web pages using tag-path ratios.

The method follows Wu et al., "Web News Extraction via Path Ratios" (2013). Article paragraphs share a root-to-leaf
tag path and have high text and punctuation density; menu blocks also share a path but score low on both.

1. Aggregate text length and punctuation per path, in total and per block. Exclude link text and paths that the
   markup identifies as boilerplate.
2. Smooth the ratios: each path inherits the maximum values from its ancestor containers, so that headings, lists and
   quotations are kept with the surrounding paragraphs.
3. Combine the four ratios into one score using their geometric mean.
4. Keep the blocks whose path scores at least a given fraction of the page's highest score.

Each page is processed within its own row, so no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.corpus import text_or_empty
from txnrisk.llm.html_blocks import PROSE_TAGS, Block, TagPath, read_blocks

# Sentence punctuation in Latin, Arabic, Devanagari and East Asian scripts.
PUNCTUATION = ".,;:!?،؟।。，、！？"

# Score multipliers for text in an article or main element, and in a container with both a headline and paragraphs.
_MAIN_WEIGHT = 10
_HEADLINE_WEIGHT = 3


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return one row per input row with `page_id`, `url` and `text`, the article's blocks joined by single spaces.

    `threshold` is the fraction of the highest path score that a path must reach. Null or empty `html` and pages with
    only boilerplate yield empty text. Malformed markup is parsed on a best-effort basis, and plain text is treated as
    the article. Tied paths are all kept. `page_id` and `url` are only passed through; other columns are ignored.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py(), threshold) for html in htmls), pa.string()
        )

    return pages.select(
        "page_id",
        "url",
        F.arrow_udf(extract, "string")(text_or_empty("html")).alias("text"),
    )


def main_text(html: str, threshold: float = 0.5) -> str:
    blocks = _remove_boilerplate(read_blocks(html))
    ratios = path_ratios(blocks)
    if not ratios:
        return ""
    scores = np.prod(smooth_ratios(ratios), axis=1) ** 0.25
    selected = {
        path
        for path, is_content in zip(
            ratios, scores >= threshold * scores.max(), strict=True
        )
        if is_content
    }
    return " ".join(block.text for block in blocks if block.path in selected)


def path_ratios(blocks: list[Block]) -> dict[TagPath, np.ndarray]:
    """Return each path's weighted text length and punctuation count, in total and per block.

    Paths that consist mostly of link text are omitted.
    """
    blocks_by_path, ratios = defaultdict(list), {}
    for block in blocks:
        blocks_by_path[block.path].append(block)
    with_h1, with_p = (
        {_find_container(path) for path in blocks_by_path if path.tag == tag}
        for tag in ("h1", "p")
    )
    has_headline = _propagate_max_to_descendants(
        ((container, 1) for container in with_h1 & with_p), blocks_by_path
    )
    for path, path_blocks in blocks_by_path.items():
        text = "".join(block.text for block in path_blocks)
        non_link_length = sum(
            len(block.text) * (1 - block.link_share) for block in path_blocks
        )
        if non_link_length >= len(text) / 2:
            totals = np.array([non_link_length, 1 + sum(map(text.count, PUNCTUATION))])
            weight = (
                _MAIN_WEIGHT**path.is_in_main * _HEADLINE_WEIGHT ** has_headline[path]
            )
            ratios[path] = weight * np.append(totals, totals / len(path_blocks))
    return ratios


def smooth_ratios(ratios: dict[TagPath, np.ndarray]) -> np.ndarray:
    """Return one row per path with the element-wise maximum ratios over all paths whose container encloses it."""
    smoothed = _propagate_max_to_descendants(
        ((_find_container(path), row) for path, row in ratios.items()), ratios
    )
    return np.array([smoothed[path] for path in ratios])


def _propagate_max_to_descendants(
    values: Iterable[tuple[TagPath, np.ndarray | int]], paths: Collection[TagPath]
) -> dict:
    """Map each of `paths` to the maximum value assigned to it or any of its ancestors."""
    node_max = defaultdict(int)
    inherited_max = {None: 0}
    for path, value in values:
        node_max[path] = np.maximum(node_max[path], value)
    for path in paths:
        unresolved = []
        while path not in inherited_max:
            unresolved.append(path)
            path = path.parent
        for node in reversed(unresolved):
            inherited_max[node] = np.maximum(inherited_max[node.parent], node_max[node])
    return inherited_max


def _remove_boilerplate(blocks: list[Block]) -> list[Block]:
    """Drop blocks inside boilerplate elements, unless the element is only a wrapper.

    A wrapper either encloses the whole page including its other boilerplate, such as a form, or encloses the page's
    only article with a headline, such as a column with the class "sidebar-left".
    """
    paths = {block.path for block in blocks}
    boilerplate_chains = {path.furniture for path in paths}
    n_wrappers = int(
        len(boilerplate_chains) > 1
        and len({chain[:1] for chain in boilerplate_chains}) == 1
    )
    allowed_chains = {chain for chain in boilerplate_chains if len(chain) == n_wrappers}
    headlines = [path for path in paths if path.tag == "h1" and path.article]
    if not any(
        path.furniture in allowed_chains and (path.article or path.tag == "h1")
        for path in paths
    ):
        article_chains = {path.article.furniture for path in headlines}
        allowed_chains |= {
            chain for chain in article_chains if len(article_chains) == len(chain) == 1
        }
    return [block for block in blocks if block.path.furniture in allowed_chains]


def _find_container(path: TagPath) -> TagPath:
    """Return the path's enclosing article, falling back to the nearest non-prose element."""
    while path.tag in PROSE_TAGS:
        path = path.parent
    return path.article or path
