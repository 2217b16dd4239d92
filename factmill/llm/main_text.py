"""Extracts the main text of web pages by tag-path ratios.

The blocks of an article share a few root-to-leaf tag paths, and those paths carry long, punctuated
text, whereas menus and notices have short or linked text. Text and punctuation counts are
aggregated per path, combined into one score, smoothed over neighbouring paths, and compared with
the page's top score. Short paragraphs are kept based on the score of their path, and headings and
lists based on the scores of neighbouring paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from factmill.llm.frames import make_text_udf, sanitize_text_column
from factmill.llm.html_blocks import Block, Element, Page, TagPath, parse_page

THRESHOLD = 0.4

_PUNCTUATION = ".,;:!?。，、！？"
# Elements that start a separate section, unlike a list, table or quotation within the text.
_CONTAINER_TAGS = frozenset("address article center details div fieldset main".split())
# Decay factors for propagating a score up to the parent element and down into a container.
_UPWARD, _INWARD = 0.5, 0.3
# Score multipliers inside <article> or <main>, and inside any other element with an <h1> child.
_DECLARED_CONTENT_GAIN, _TITLED_GAIN = 8.0, 3.0
_MAX_TITLE_DISTANCE = 4
_MAX_LINK_DENSITY = 0.7

_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Common comment section headings in English, French, German and Spanish.
_COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+ |(readers?'?|user) |(add|leave|post) a )?"
    r"(comments?|repl(y|ies)|commentaires?|kommentare?|comentarios?)( ?\(\d+\))?:?",
    re.IGNORECASE,
)


@dataclass(slots=True)
class _PathStats:
    """Aggregate statistics for the blocks on one tag path. ``chars`` excludes link text."""

    blocks: int = 0
    elements: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0
    holders: set[Element | None] = field(default_factory=set)

    @property
    def unlinked(self) -> float:
        return self.chars / (self.chars + self.link_chars)

    def fused(self) -> float:
        """Score the path by text length times the square root of its punctuation count.

        Each is the geometric mean of its total, its per-block ratio and its per-parent ratio. The
        per-parent ratio distinguishes article paragraphs from the same amount of text in comments
        or teasers, which each have their own wrapper.
        """
        normalizer = (self.blocks * len(self.holders)) ** (1 / 3)
        return (
            self.chars
            / normalizer
            * math.sqrt(1 + self.punctuation / normalizer)
            * self.unlinked
        )


def extract_main_text(
    pages: DataFrame, threshold: float = THRESHOLD, *, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's title and article blocks, in order, one per line.

    A path is selected if it scores at least ``threshold`` times the page's top score, so tied paths
    are all selected. The text is empty if the HTML is null or empty, or contains only links and
    elements marked as boilerplate. Pages are processed independently, so there is no shuffle and
    no skew from large sites.
    """
    extract_udf = make_text_udf(
        pages.sparkSession,
        partial(_extract_main_text_batch, threshold=threshold),
        "string",
    )
    return pages.withColumn("text", extract_udf(sanitize_text_column(html_col)))


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    page = parse_page(html)
    page.blocks = _drop_comment_sections(page)
    path_stats = _aggregate_path_stats(page.blocks)
    weights = _compute_markup_weights(page.paths, path_stats)
    scores = {path: stats.fused() * weights[path] for path, stats in path_stats.items()}
    best_path = max(scores, key=scores.get, default=None)
    if best_path is None or not scores[best_path]:
        return ""
    smoothed = _smooth_scores(
        page.paths, scores, best_path, is_repeated=path_stats[best_path].elements > 1
    )
    selected_paths = {
        path
        for path, stats in path_stats.items()
        if weights[path]
        and (
            path is best_path
            or smoothed[path] * stats.unlinked >= threshold * scores[best_path]
        )
    }
    block_indices = [
        index
        for index, block in enumerate(page.blocks)
        if block.path in selected_paths and not _is_link_item(block)
    ]
    is_multiline = (
        best_path.tag in ("div", "td")
        and path_stats[best_path].blocks > path_stats[best_path].elements
    )
    if is_multiline or (best_path.parent and _is_container(best_path.parent)):
        container_path = best_path if is_multiline else best_path.parent
        block_indices = _trim_boilerplate_containers(
            page, block_indices, best_path, container_path, threshold
        )
    content = [page.blocks[index] for index in block_indices]
    if block_indices and all(block.path.tag != "h1" for block in content):
        preceding_blocks = page.blocks[
            max(0, block_indices[0] - _MAX_TITLE_DISTANCE) : block_indices[0]
        ]
        content[:0] = [
            block for block in preceding_blocks if _is_title(block.path, weights)
        ][-1:]
    return "\n".join(block.text for block in content)


def _extract_main_text_batch(pages: pa.Array, threshold: float) -> pa.Array:
    return pa.array(
        [main_text(html, threshold) for html in pages.to_pylist()], pa.string()
    )


def _drop_comment_sections(page: Page) -> list[Block]:
    """Return the page's blocks without its comment sections.

    A comment section runs from a heading such as "3 comments" to the end of its parent element.
    It is kept as part of the article if a heading with the same path, or the title, follows it.
    """
    subtree_start = {element: index for index, element in enumerate(page.elements)}
    subtree_end = dict(subtree_start)
    for element in reversed(page.elements[1:]):
        subtree_end[element.parent] = max(
            subtree_end[element.parent], subtree_end[element]
        )
    content_blocks: list[Block] = []
    pending_blocks: list[Block] = []
    for block in page.blocks:
        is_comment_heading = block.path.tag in _HEADING_TAGS[
            1:
        ] and _COMMENT_HEADING_PATTERN.fullmatch(block.text)
        if pending_blocks:
            section = pending_blocks[0].element.parent
            if (
                not subtree_start[section]
                <= subtree_start[block.element]
                <= subtree_end[section]
            ):
                pending_blocks = []
            elif block.path.tag == "h1" or (
                block.path is pending_blocks[0].path and not is_comment_heading
            ):
                content_blocks += pending_blocks
                pending_blocks = []
        (
            pending_blocks if pending_blocks or is_comment_heading else content_blocks
        ).append(block)
    return content_blocks


def _aggregate_path_stats(blocks: list[Block]) -> dict[TagPath, _PathStats]:
    path_stats: dict[TagPath, _PathStats] = defaultdict(_PathStats)
    for text, link_chars, element in blocks:
        stats = path_stats[element.path]
        stats.blocks += 1
        stats.chars += len(text) - link_chars
        stats.link_chars += link_chars
        stats.punctuation += sum(map(text.count, _PUNCTUATION))
        stats.holders.add(element.parent)
    for element in {block.element for block in blocks}:
        path_stats[element.path].elements += 1
    return dict(path_stats)


def _compute_markup_weights(
    paths: list[TagPath], path_stats: dict[TagPath, _PathStats]
) -> dict[TagPath, float]:
    """Weight each path by its markup: 0 inside boilerplate, and boosted inside an article.

    The boilerplate flag is ignored on elements that wrap the page, such as a form or unclosed menu.
    """
    char_counts = Counter({path: stats.chars for path, stats in path_stats.items()})
    landmarks = Counter({path: 1 for path in paths if path.tag in ("h1", "main")})
    root = paths[0]
    for path in reversed(paths[1:]):
        char_counts[path.parent] += char_counts[path]
        landmarks[path.parent] += landmarks[path]
    wrapper_threshold = max(200, char_counts[root] * (0.5 if landmarks[root] else 0.95))
    weights = {root: 1.0}
    for path in paths[1:]:
        weights[path] = weights[path.parent]
        if path.is_margin and not (
            char_counts[path] > wrapper_threshold and landmarks[path] == landmarks[root]
        ):
            weights[path] = 0.0
        elif weights[path] and path.tag in ("article", "main"):
            weights[path] = _DECLARED_CONTENT_GAIN
        elif weights[path] and any(
            child.tag == "h1" for child in path.children.values()
        ):
            weights[path] = max(weights[path], _TITLED_GAIN)
    return weights


def _smooth_scores(
    paths: list[TagPath],
    scores: dict[TagPath, float],
    best_path: TagPath,
    is_repeated: bool,
) -> dict[TagPath, float]:
    """Propagate scores to each path from its siblings and ancestors.

    Scores also decay with each level between the best path and their common ancestor. If
    ``is_repeated`` is set, the best path's elements are treated as paragraphs regardless of tag.
    """
    proximity = {}
    ancestor = best_path.parent or best_path
    decay = 1.0
    while ancestor:
        proximity[ancestor] = decay
        decay *= _UPWARD if _is_container(ancestor) else 1.0
        ancestor = ancestor.parent
    for path in paths:
        proximity.setdefault(path, proximity.get(path.parent))
    base_scores = {path: scores.get(path, 0.0) * proximity[path] for path in paths}

    # Each element takes the maximum of its own score and those of the text it directly contains.
    smoothed = dict(base_scores)
    for path in reversed(paths[1:]):
        is_boundary = _is_container(path) and not (path is best_path and is_repeated)
        smoothed[path.parent] = max(
            smoothed[path.parent],
            base_scores[path] * _INWARD if is_boundary else smoothed[path],
        )

    # Wrappers inside the <article> that encloses the best path are not section boundaries.
    article = best_path
    while article and article.tag != "article":
        article = article.parent
    article_paths = {article}
    for path in paths[1:]:
        if path.parent in article_paths and path.tag != "article":
            article_paths.add(path)
        is_boundary = path.tag in _CONTAINER_TAGS and not (
            path in article_paths and path.children
        )
        inherited_score = (
            base_scores[best_path] if path is article else smoothed[path.parent]
        )
        smoothed[path] = max(
            smoothed[path], inherited_score * (_INWARD if is_boundary else 1.0)
        )
    return smoothed


def _trim_boilerplate_containers(
    page: Page,
    block_indices: list[int],
    best_path: TagPath,
    container_path: TagPath,
    threshold: float,
) -> list[int]:
    """Drop leading and trailing containers that have little text relative to the largest one.

    Without CSS classes, a notice or footer may be in a container with the same path as the article.
    Nothing is trimmed if the largest container holds a single paragraph.
    """
    container_by_element: dict[Element | None, Element | None] = {None: None}
    for element in page.elements:
        container_by_element[element] = (
            element
            if element.path is container_path
            else container_by_element[element.parent]
        )
    lengths_by_container = defaultdict(list)
    for block in page.blocks:
        if block.path is best_path:
            lengths_by_container[container_by_element[block.element]].append(
                len(block.text)
            )
    largest_container_lengths = max(lengths_by_container.values(), key=sum)
    if len(largest_container_lengths) == 1:
        return block_indices
    min_chars = threshold * sum(largest_container_lengths)
    content_containers = {
        None,
        *(
            element
            for element, lengths in lengths_by_container.items()
            if sum(lengths) >= min_chars
        ),
    }
    content_indices = [
        index
        for index in block_indices
        if container_by_element[page.blocks[index].element] in content_containers
    ]
    return [
        index
        for index in block_indices
        if content_indices and content_indices[0] <= index <= content_indices[-1]
    ]


def _is_link_item(block: Block) -> bool:
    """Detect menu entries and teasers by link density. Linked paragraphs and headings are exempt."""
    is_item = block.path.tag in ("li", "div", "td", "body")
    return is_item and block.link_chars > _MAX_LINK_DENSITY * len(block.text)


def _is_container(path: TagPath) -> bool:
    """Return whether the path ends in a container tag or a layout table cell with child blocks."""
    return path.tag in _CONTAINER_TAGS or (path.tag == "td" and bool(path.children))


def _is_title(path: TagPath, weights: dict[TagPath, float]) -> bool:
    """Return whether the path is an <h1> outside boilerplate or in the article's own header."""
    if path.tag != "h1":
        return False
    in_article_header = weights.get(path.parent.parent) == _DECLARED_CONTENT_GAIN
    return bool(weights[path]) or in_article_header
