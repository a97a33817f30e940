"""Locate the main article of a page from the amount of page-specific text in each block."""

from typing import NamedTuple

import numpy as np

# Score multiplier for a container that holds the page title, and how many blocks before it the title may appear.
_TITLE_BONUS, _TITLE_REACH = 4, 3
# Weight for text that should be selected as the article only when the page has no other text.
FALLBACK_WEIGHT = 1e-6


class Region(NamedTuple):
    """A scored container spanning the blocks ``first:end``.

    ``total`` is all of its page-specific text, ``direct`` excludes nested containers, and ``merit`` is its score.
    """

    first: int
    end: int
    marked: bool
    kind: int
    total: float
    direct: float
    merit: float
    titled: bool


def find_article_range(
    containers: list[dict],
    text_weights: np.ndarray,
    is_title: np.ndarray,
    is_hinted: np.ndarray,
) -> tuple[int, int, bool]:
    """Return the article's start block, its exclusive end block, and whether it is an ``<article>`` element.

    An ``<article>`` element is preferred unless it is an untitled teaser next to a much longer text. Otherwise the
    highest-scoring container is used, or an earlier one with a comparable score, since comments follow an article.
    A container whose blocks are all flagged as likely boilerplate in ``is_hinted`` is used only as a last resort.
    """
    regions = _score_regions(containers, text_weights, is_title, is_hinted)
    best = max(regions, key=lambda region: region.merit)
    if articles := [region for region in regions if region.marked]:
        article = max(
            articles,
            key=lambda region: (
                is_title[region.first : region.end].any(),
                region.total,
            ),
        )
        is_disjoint = article.end <= best.first or best.end <= article.first
        if (
            is_title[article.first : article.end].any()
            or not is_disjoint
            or 2 * article.total >= best.total
        ):
            return (
                _extend_to_title(article.first, article.end, is_title),
                article.end,
                True,
            )
    if not best.titled:
        best = next(
            (
                region
                for region in regions
                if region.end <= best.first and 2 * region.merit > best.merit
            ),
            best,
        )
    start, end = _extend_to_similar_neighbors(best, regions)
    return _extend_to_title(start, end, is_title), end, False


def _score_regions(
    containers: list[dict],
    text_weights: np.ndarray,
    is_title: np.ndarray,
    is_hinted: np.ndarray,
) -> list[Region]:
    """Score each container by its direct text plus half the score of its child containers.

    A single-block container is treated as a paragraph, so its text counts as direct text of its parent.
    """
    text_cumsum, title_cumsum, hint_cumsum = (
        [0, *values.cumsum().tolist()] for values in (text_weights, is_title, is_hinted)
    )
    regions, stack = [], []
    for container in containers:
        start, end, is_article, kind = container.values()
        total_text = direct_text = text_cumsum[end] - text_cumsum[start]
        inherited_score = 0
        while stack and stack[-1][0] >= start:
            _, child_text, child_score = stack.pop()
            direct_text = direct_text - child_text
            inherited_score = inherited_score + child_score / 2
        weight = (
            FALLBACK_WEIGHT
            if hint_cumsum[end] - hint_cumsum[start] == end - start
            else 1
        )
        if end - start > 1 or weight < 1:
            stack.append((start, total_text, weight * (direct_text + inherited_score)))
        has_title = title_cumsum[end] > title_cumsum[max(start - _TITLE_REACH, 0)]
        score = weight * (
            direct_text * (_TITLE_BONUS if has_title else 1) + inherited_score
        )
        regions.append(
            Region(
                start, end, is_article, kind, total_text, direct_text, score, has_title
            )
        )
    return regions


def _extend_to_similar_neighbors(
    best: Region, regions: list[Region]
) -> tuple[int, int]:
    """Extend the range over same-kind containers at most one block apart, since an article may span several."""
    density = best.total / max(best.end - best.first, 1)
    same_kind = (region for region in regions if region.kind == best.kind != 0)
    similar = [
        region
        for region in same_kind
        if 2 * region.direct > density * (region.end - region.first)
    ]
    start, end = best.first, best.end
    for region in similar:
        end = region.end if end <= region.first <= end + 1 else end
    for region in reversed(similar):
        start = region.first if start - 1 <= region.end <= start else start
    return start, end


def _extend_to_title(start: int, end: int, is_title: np.ndarray) -> int:
    return (
        start - 1
        if start and is_title[start - 1] and not is_title[start:end].any()
        else start
    )
