"""Main text extraction from web pages using tag-path ratios (based on Wu et al., 2013 and 2016).

Text blocks with the same tag path have the same role in a page. Article paths have a lot of text and punctuation
per occurrence and few links, unlike the paths of menus and teasers.
Class names and ids are only a prior, which strong ratios can override.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tickerloom.llm.html_blocks import HEADING_TAGS, Block, Element, parse_page
from tickerloom.llm.text_arrays import iter_text_chunks

THRESHOLD = 0.5

_CHUNK_BYTES = 4 << 20
_TITLE_WEIGHT = 3.0
_HEADING_WEIGHT = 0.25
_SECTION_WEIGHT = 1.5
_LANDMARK_WEIGHTS = {"main": 3.0, "article": 10.0}
_MAX_LINK_DENSITY = 0.7
# Roughly the score of one long sentence. Lower scores do not override a name prior, even on an otherwise empty page.
_PRIOR_OVERRIDE_SCORE = 16.0
# Tables, code, figures and quotations are article content even though they don't score like prose.
_STRUCTURED_CONTENT_TAGS = frozenset("table pre figure blockquote dl".split())


class _ElementContext(NamedTuple):
    """An element's tag `path` id, its enclosing page `area`, and the `weight` of that area.

    `suspect` is the nearest element with a boilerplate name, and `box` is the nearest named container in an article.
    """

    path: int
    area: Element
    weight: float
    suspect: Element | None = None
    box: Element | None = None


class _ScoredPath(NamedTuple):
    """A tag path's `blocks`, the first block's context (`place`), and its raw (`fused`) and `weighted` scores."""

    blocks: list[Block]
    place: _ElementContext
    fused: float
    weighted: float

    @property
    def is_heading(self) -> bool:
        return self.blocks[0].element.tag in HEADING_TAGS


def _find_page_wrappers(elements: list[Element]) -> set[Element]:
    """Find elements that contain areas and all of the page's text, and so must also contain the article."""
    parents = {element.parent for element in elements[1:] if element.is_area}
    return {
        parent
        for parent in parents
        if parent.tag in ("div", "form") and parent.chars == elements[0].chars
    }


def _find_listed_articles(elements: list[Element]) -> set[Element]:
    """Find untitled sibling articles, such as teasers and reader comments."""
    untitled = [
        element
        for element in elements
        if element.landmark == "article" and not element.has_title
    ]
    counts_by_parent = Counter(article.parent for article in untitled)
    return {article for article in untitled if counts_by_parent[article.parent] > 1}


def _build_element_contexts(elements: list[Element]) -> dict[Element, _ElementContext]:
    """Map each element to its context.

    Boilerplate gets zero weight unless it wraps the page, is an article header, or has a title and most of the text.
    """
    root, path_ids = elements[0], {}
    contexts = {root: _ElementContext(0, root, 1.0)}
    h1_parents = {element.parent for element in elements if element.tag == "h1"}
    wrappers = _find_page_wrappers(elements)
    listed_articles = _find_listed_articles(elements)
    for element in elements[1:]:
        path, area, weight, suspect, container = contexts[element.parent]
        # Articles and unnamed containers can only be told apart by position, so each gets its own path.
        # Unnamed containers that are sections under the same title still share a path.
        is_unnamed_container = (
            element.is_area and not element.names and element.tag != "section"
        )
        is_under_title = area is not root and element.parent in h1_parents
        has_own_path = (
            element.landmark == "article" or is_unnamed_container and not is_under_title
        )
        path = path_ids.setdefault(
            element if has_own_path else (path, element.tag, element.names),
            len(path_ids) + 1,
        )
        is_likely_article = (
            element.landmark or area.landmark or 2 * element.chars > root.chars
        )
        is_content = element in wrappers or element.has_title and is_likely_article
        is_article_header = (
            element.tag == "header"
            and element.has_heading
            and area.landmark == "article"
        )
        if element.furniture and not is_content and not is_article_header:
            weight = 0.0
        if weight and element.landmark and element not in listed_articles:
            weight = max(weight, _LANDMARK_WEIGHTS[element.landmark])
        if (
            element.prior < 1
            and not is_content
            and (suspect is None or element.prior <= suspect.prior)
        ):
            suspect = element
        if element.tag in _STRUCTURED_CONTENT_TAGS or element.has_title:
            container = None
        elif (
            area.landmark == "article"
            and element.tag in ("div", "section")
            and element.names
        ):
            container = element
        if element.landmark or element.is_area and area.landmark != "article":
            area = element
        contexts[element] = _ElementContext(path, area, weight, suspect, container)
    return contexts


def _is_navigation(blocks: list[Block]) -> bool:
    return sum(block.link_chars for block in blocks) > _MAX_LINK_DENSITY * sum(
        len(block.text) for block in blocks
    )


def _compute_fused_score(blocks: list[Block], num_areas: int) -> float:
    """Return the geometric mean of a path's four ratios: text and punctuation, each per area and per block."""
    text_chars = sum(len(block.text) - block.link_chars for block in blocks)
    text = "".join(block.text for block in blocks)
    punct_chars = sum(map(text.count, ".,;:!?。，、！？"))
    ratios = (
        text_chars / num_areas,
        text_chars / len(blocks),
        1 + punct_chars / num_areas,
        1 + punct_chars / len(blocks),
    )
    return math.prod(ratios) ** (1 / len(ratios))


def _score_paths(
    blocks: list[Block], contexts: dict[Element, _ElementContext]
) -> list[_ScoredPath]:
    """Score each path that is neither explicit boilerplate nor mostly links. Titles are allowed to be links."""
    blocks_by_path, paths = defaultdict(list), []
    for block in blocks:
        context = contexts[block.element]
        if context.weight and not (
            block.element.tag in ("div", "body") and _is_navigation([block])
        ):
            blocks_by_path[context.path].append(block)
    for path_blocks in blocks_by_path.values():
        tag = path_blocks[0].element.tag
        context = contexts[path_blocks[0].element]
        if tag == "h1" or not _is_navigation(path_blocks):
            area = context.area
            containers = {
                contexts[b.element].box or contexts[b.element].area for b in path_blocks
            }
            has_title = area.parent and (
                area.has_title or area.parent.parent and area.parent.has_title
            )
            weight = (
                context.weight
                * (_TITLE_WEIGHT if has_title else 1)
                * (_HEADING_WEIGHT if tag in HEADING_TAGS else 1)
            )
            fused_score = _compute_fused_score(path_blocks, len(containers))
            paths.append(
                _ScoredPath(path_blocks, context, fused_score, fused_score * weight)
            )
    return paths


def _compute_priors(
    paths: list[_ScoredPath], contexts: dict[Element, _ElementContext]
) -> list[float]:
    """Return each path's name-based score multiplier. Penalties are lifted if a path ranks best despite them."""
    exempt_names = set()

    def get_prior(path: _ScoredPath) -> float:
        suspect = path.place.suspect
        return suspect.prior if suspect and suspect.names not in exempt_names else 1.0

    best_path = max(paths, key=lambda path: path.weighted * get_prior(path))
    if suspect := best_path.place.suspect:
        # If a landmark marks the article, any text inside it overrides the prior; text outside must score much higher.
        max_weight = max(context.weight for context in contexts.values())
        score = best_path.fused * (_SECTION_WEIGHT if suspect.has_heading else 1)
        is_in_landmark = max_weight > 1 and best_path.place.weight == max_weight
        if not is_in_landmark and score < _PRIOR_OVERRIDE_SCORE * max_weight:
            return [float(not path.place.suspect) for path in paths]
    while suspect:
        exempt_names.add(suspect.names)
        suspect = contexts[suspect.parent].suspect
    return list(map(get_prior, paths))


def _compute_article_similarities(
    paths: list[_ScoredPath],
    priors: list[float],
    contexts: dict[Element, _ElementContext],
) -> dict[Element, float]:
    """Return the similarity of each named container in an article to that article's best path, capped at 1.

    A single container is compared by per-block score, so it may be short. Repeated containers, such as reader
    comments, are each compared with the whole path. A container inherits the best similarity of those nested in it.
    """
    body_paths = [
        (path, prior) for path, prior in zip(paths, priors) if not path.is_heading
    ]
    best_paths = {
        path.place.area: path
        for path, _ in sorted(body_paths, key=lambda pair: pair[0].fused * pair[1])
    }
    baselines = {
        area: _compute_fused_score(path.blocks, len(path.blocks))
        for area, path in best_paths.items()
    }
    similarities: dict[Element, float] = defaultdict(float)
    for path in (path for path in paths if path.place.box):
        containers, area = {contexts[block.element].box for block in path.blocks} - {
            None
        }, path.place.area
        if path.is_heading:
            ratio = float(len(path.blocks[0].text) == path.place.box.chars)
        elif len(containers) > 1 and not path.place.box.has_heading:
            ratio = path.fused / best_paths[area].fused
        else:
            weight = _SECTION_WEIGHT if path.place.box.has_heading else 1
            ratio = (
                weight
                * _compute_fused_score(path.blocks, len(path.blocks))
                / baselines[area]
            )
        for node in containers:
            while node and similarities[node] < min(ratio, 1):
                similarities[node], node = min(ratio, 1), (
                    None if path.is_heading else contexts[node.parent].box
                )
    return similarities


def _compute_smoothed_scores(
    blocks: list[Block], contexts: dict[Element, _ElementContext]
) -> dict[Block, float]:
    """Score each candidate block, smoothing over the element tree and then in document order.

    A path inherits the best score among areas with the same tag path, which boosts an article's headings, lists and
    quotations. A block that interrupts an area inherits that area's score, which boosts tables, and a title inherits
    the next block's score. Each block's score is then scaled by its name prior and container similarity.
    """
    paths = _score_paths(blocks, contexts)
    if not paths:
        return {}
    priors = _compute_priors(paths, contexts)
    similarities = _compute_article_similarities(paths, priors, contexts)
    area_scores = defaultdict(float)
    multipliers = {}
    for path, prior in zip(paths, priors):
        path_id, area = path.place.path, contexts[path.place.area]
        area_scores[path_id] = max(area_scores[path_id], path.weighted)
        propagated_score = path.weighted * (
            1 if area.suspect is path.place.suspect else prior
        )
        area_scores[area.path] = max(area_scores[area.path], propagated_score)
        for block in path.blocks:
            multipliers[block] = prior * (
                similarities[container]
                if (container := contexts[block.element].box)
                else 1
            )

    def get_scoring_area(element: Element) -> Element:
        # A named, text-only container, such as a notice, is scored independently unless it is inside an article.
        area = contexts[element].area
        return (
            element
            if element.tag == "div" and element.names and area.landmark != "article"
            else area
        )

    areas = {
        block: get_scoring_area(block.element)
        for block, multiplier in multipliers.items()
        if multiplier
    }
    last_blocks = {areas[block]: block for block in blocks if block in areas}
    scores, area_stack = {}, [(None, 0.0)]
    for block in filter(areas.__contains__, blocks):
        area = areas[block]
        if area_stack[-1][0] is not area:
            area_stack.append(
                (area, max(area_stack[-1][1], area_scores[contexts[area].path]))
            )
        scores[block] = (
            multipliers[block]
            * (area_stack.pop() if block is last_blocks[area] else area_stack[-1])[1]
        )
    for block, next_block in pairwise(blocks):
        starts_new_title = (
            next_block.element.tag == "h1" and next_block.element is not block.element
        )
        if block.element.tag == "h1" and block in scores and not starts_new_title:
            scores[block] = max(scores[block], scores.get(next_block, 0))
    return scores


def main_text(source: str, threshold: float = THRESHOLD) -> str:
    """Return the page's blocks whose smoothed score is at least `threshold` times the best score, one per line."""
    elements, blocks = parse_page(source)
    scores = _compute_smoothed_scores(blocks, _build_element_contexts(elements))
    cutoff = threshold * max(scores.values(), default=0)
    return "\n".join(block.text for block, score in scores.items() if score >= cutoff)


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace the `html` column of `pages` with `text`, the main content with boilerplate removed.

    Pages are processed without a shuffle, in time linear in their length even for malformed markup. Null html or a
    boilerplate-only page produces an empty string. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output. Other columns pass through, but an existing `text` column is replaced. Invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    pages = pages.drop("text").withColumn("html", make_valid_utf8("html"))

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES, "html"):
            texts = [
                main_text(source or "", threshold)
                for source in chunk["html"].to_pylist()
            ]
            yield chunk.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    return pages.mapInArrow(
        extract_partition, pages.drop("html").schema.add("text", "string")
    )
