"""Main content extraction using tag-path ratios (Wu et al., "Web News Extraction via Path Ratios", CIKM 2013).

An article's paragraphs share one tag path from the root and contain long, punctuated text. Menus, teasers and
comments are on other paths, with less and shorter text. Each page is processed in four steps:

1. *Aggregate.* Count each path's non-link characters and punctuation marks, in total and per block. For paths through
   a thread of comments or teasers, the total is averaged per entry so that a long thread cannot outweigh the article.
2. *Smooth.* Propagate the four features through the path tree. They decay slowly across text-structure tags and
   quickly across page-layout tags, so subheadings, lists and tables score similarly to the surrounding paragraphs.
3. *Fuse.* Combine the features into one score per path.
4. *Threshold.* Keep every block, regardless of length, on paths that score close enough to the maximum.

Each page is processed independently in the task that reads it, so no shuffle is needed.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from starcast.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADINGS,
    Block,
    Element,
    parse_page,
)
from starcast.llm.html_hints import Hint, hint, is_muted
from starcast.llm.tasks import map_texts

# A path is kept if its score exceeds this fraction of the highest path score.
THRESHOLD = 0.4

# Decay factors for an edge within a text, into a named part of an article, and between page sections, respectively.
NEAR, APART, FAR = 0.95, 0.3, 0.15

# Weight multiplier, applied once for each of: inside an article, inside the main section, and next to the headline.
CONTENT_WEIGHT = 4.0

# Score multiplier for headlines, to compensate for their short length.
HEADLINE_WEIGHT = 8.0

# Sentence and clause punctuation in Latin, CJK, Arabic and Indic scripts.
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")

# A container whose only child has one of these tags is treated as a wrapper within the text, not a page section.
_STRUCTURED_TAGS = HEADINGS | {"blockquote", "figure", "pre", "table"}

# Tags that can be thread entries, and tags within article sections that must not be mistaken for bylines.
_ENTRY_TAGS = CONTAINER_TAGS | {"li"}
_NON_BYLINE_TAGS = frozenset("caption dd dt figcaption h1 h2 li pre td th".split())
_MAX_BYLINE_CHARS = 80


class ScoredBlock(NamedTuple):
    """A text block with its index in the page (``place``), its ``path`` id, and that path's normalized ``score``."""

    place: int
    tag: str
    path: int
    score: float
    text: str


_SCORED_BLOCK_TYPE = pa.struct(
    zip(
        ScoredBlock._fields,
        [pa.int32(), pa.string(), pa.int32(), pa.float64(), pa.string()],
    )
)


@dataclass(slots=True)
class TagPath:
    """A node in the path tree. ``up`` and ``down`` are the decay factors on the edge to the path with id ``parent``.

    ``n_entries`` is the number of entries in the innermost thread on this path, if any.
    """

    tag: str = ""
    parent: int = 0
    up: float = NEAR
    down: float = NEAR
    within: frozenset[Hint] = frozenset()
    n_entries: int = 0
    n_blocks: int = 0
    n_chars: int = 0
    n_unlinked: float = 0.0
    n_marks: float = 0.0

    @property
    def weight(self) -> float:
        """Text weight derived from the hints along the path. Threads away from the headline are down-weighted."""
        is_side_thread = self.n_entries > 0 and Hint.HEADLINED not in self.within
        return (
            0.0
            if Hint.FURNITURE in self.within
            else CONTENT_WEIGHT ** (len(self.within) - is_side_thread)
        )


def _first_block_by_element(blocks: Iterable[Block]) -> dict[Element, Block]:
    """Map each element to the first block in its subtree."""
    first_blocks = {}
    for block in blocks:
        element = block.element
        while element and element not in first_blocks:
            first_blocks[element], element = block, element.parent
    return first_blocks


def _is_byline(entry: Element, block: Block) -> bool:
    """Return whether a block is an entry's byline: a short line that is not a sentence and has a link or a date."""
    element, text, link_density = block
    if (
        len(text) > _MAX_BYLINE_CHARS
        or text.endswith((".", "。"))
        or element.tag in _NON_BYLINE_TAGS
        and element is not entry
    ):
        return False
    return (
        link_density > 0 or element.tag not in HEADINGS and any(map(str.isdigit, text))
    )


def _get_class_or_id(element: Element) -> str:
    return element.attributes.get("class") or element.attributes.get("id", "").rstrip(
        "0123456789"
    )


class _PageOutline:
    """Subtree statistics and structural information for each element of a page."""

    def __init__(self, elements: Sequence[Element], blocks: Sequence[Block]):
        self.root = elements[0]
        self.n_chars = Counter()
        self.n_blocks = Counter(block.element for block in blocks)
        self.headlined = {element.parent for element in elements if element.tag == "h1"}
        self.landmarks = {
            element for element in elements if element.tag in ("h1", "main")
        }
        self.frames = set()
        for block in blocks:
            self.n_chars[block.element] += len(block.text)
        for element in reversed(elements[1:]):
            self.n_chars[element.parent] += self.n_chars[element]
            self.n_blocks[element.parent] += self.n_blocks[element]
            if element in self.landmarks:
                self.landmarks.add(element.parent)
            if element.parent.n_children == 1 and (
                element.tag in _STRUCTURED_TAGS or element in self.frames
            ):
                self.frames.add(element.parent)
        self.entries = self._entries(elements[1:], blocks)

    def _entries(
        self, elements: Sequence[Element], blocks: Sequence[Block]
    ) -> set[Element]:
        """Find thread entries: similar multi-block siblings, over 75% of which start or end with a byline."""
        boundary_maps = (
            _first_block_by_element(blocks),
            _first_block_by_element(reversed(blocks)),
        )
        sibling_groups = defaultdict(list)
        for element in elements:
            if (
                self.n_blocks[element] > 1
                and element.tag in _ENTRY_TAGS
                and element not in self.landmarks
            ):
                sibling_groups[
                    element.parent, element.tag, _get_class_or_id(element)
                ].append(element)

        def is_thread(group: list[Element]) -> bool:
            return any(
                sum(_is_byline(entry, boundary[entry]) for entry in group)
                > 0.75 * len(group)
                for boundary in boundary_maps
            )

        return {
            entry
            for group in sibling_groups.values()
            if len(group) > 1 and is_thread(group)
            for entry in group
        }

    def role(self, element: Element, ancestor_hints: frozenset[Hint]) -> Hint | None:
        """Resolve the element's hint in context to article, main section, boilerplate (``FURNITURE``) or ``None``."""
        role = hint(element.tag, element.attributes)
        text_fraction = self.n_chars[element] / self.n_chars[self.root]
        if role is Hint.HEADER:
            return None if ancestor_hints else Hint.FURNITURE
        if role is Hint.SUSPECT:
            wraps_page = (
                text_fraction > 0.5
                and element in self.landmarks
                or text_fraction > 0.9
                and element.tag == "form"
            )
            return None if wraps_page else Hint.FURNITURE
        return role

    def step(
        self, element: Element, parent: TagPath
    ) -> tuple[tuple, float, float, frozenset[Hint]]:
        """Return the key that distinguishes the element's path from its siblings', plus ``up``, ``down``, ``within``.

        Containers are keyed by class or id. Outside an article, multi-block containers with neither are keyed by
        position, unless they are thread entries.
        """
        hints = {
            self.role(element, parent.within),
            Hint.HEADLINED if element in self.headlined else None,
        } - {None}
        path_hints = parent.within | hints
        is_multi_block = self.n_blocks[element] > 1
        if (
            element.tag not in CONTAINER_TAGS
            and not (element.tag == "td" and is_multi_block)
            or element in self.frames
        ):
            return (element.tag, path_hints), NEAR, NEAR, path_hints
        name = _get_class_or_id(element)
        if Hint.ARTICLE in parent.within and element.tag != "article":
            return (
                (element.tag, path_hints, name),
                NEAR,
                APART if name else NEAR,
                path_hints,
            )
        decay = FAR if name or hints or is_multi_block else NEAR
        position = is_multi_block and element not in self.entries and element.place
        return (
            (element.tag, path_hints, name or position, element in self.entries),
            decay,
            decay,
            path_hints,
        )


def aggregate(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> tuple[list[TagPath], list[int]]:
    """Return the tag paths (parents before children) and each block's path id. The page must contain text."""
    outline = _PageOutline(elements, blocks)
    paths = [TagPath()]
    key_to_path_id = {}
    element_to_path_id = {elements[0]: 0}

    def get_or_create_path(parent_id: int, tag: str, key: tuple, *path_fields) -> int:
        path_id = key_to_path_id.setdefault((parent_id, key), len(paths))
        if path_id == len(paths):
            paths.append(TagPath(tag, parent_id, *path_fields))
        return path_id

    def resolve_block_path(block: Block) -> int:
        """Return the block's path id, separating link-only containers (e.g. banners) from those used as paragraphs."""
        path_id = element_to_path_id[block.element]
        is_link_only = block.linked == 1 and block.element.tag in CONTAINER_TAGS
        return (
            get_or_create_path(path_id, "a", ("a",), NEAR, NEAR, paths[path_id].within)
            if is_link_only
            else path_id
        )

    for element in filter(outline.n_blocks.get, elements[1:]):
        parent_id = element_to_path_id[element.parent]
        key, *path_fields = outline.step(element, paths[parent_id])
        element_to_path_id[element] = get_or_create_path(
            parent_id, element.tag, (element.in_link, *key), *path_fields
        )
        paths[element_to_path_id[element]].n_entries += (
            element in outline.entries and Hint.ARTICLE not in paths[parent_id].within
        )
    block_path_ids = list(map(resolve_block_path, blocks))
    for path in paths[1:]:
        path.n_entries = path.n_entries or paths[path.parent].n_entries
    for (_, text, link_density), path_id in zip(blocks, block_path_ids):
        path = paths[path_id]
        non_link_ratio = 1.0 if path.tag == "h1" else 1 - link_density
        path.n_blocks += 1
        path.n_chars += len(text)
        path.n_unlinked += non_link_ratio * len(text)
        path.n_marks += non_link_ratio * len(_PUNCTUATION.findall(text))
    return paths, block_path_ids


def smooth_path_features(
    paths: Sequence[TagPath], values: Sequence[float]
) -> list[float]:
    """For each path, sum the feature values of all paths, each decayed along the tree edges between the two."""
    subtree_sums = list(values)
    for path_id in range(len(paths) - 1, 0, -1):
        subtree_sums[paths[path_id].parent] += paths[path_id].up * subtree_sums[path_id]
    smoothed = subtree_sums[:1]
    for path, subtree_sum in zip(paths[1:], subtree_sums[1:]):
        smoothed.append(
            subtree_sum
            + path.down * max(0.0, smoothed[path.parent] - path.up * subtree_sum)
        )
    return smoothed


def fuse_path_scores(paths: Sequence[TagPath]) -> list[float]:
    """Score each path by the geometric mean of its total and per-block text length, boosted up to 2x by punctuation."""

    def smoothed_geometric_mean(totals: list[float]) -> list[float]:
        per_block = [
            total / max(path.n_blocks, 1) for total, path in zip(totals, paths)
        ]
        per_entry = [
            total / max(path.n_entries, 1) for total, path in zip(totals, paths)
        ]
        return [
            math.sqrt(entry_avg * block_avg)
            for entry_avg, block_avg in zip(
                smooth_path_features(paths, per_entry),
                smooth_path_features(paths, per_block),
            )
        ]

    length_scores = smoothed_geometric_mean(
        [path.weight * path.n_unlinked for path in paths]
    )
    punct_scores = smoothed_geometric_mean(
        [path.weight * path.n_marks for path in paths]
    )
    max_punct_score = max(punct_scores) or 1.0
    scores = []
    for path, length_score, punct_score in zip(paths, length_scores, punct_scores):
        non_link_ratio = (
            path.n_unlinked / path.n_chars if path.n_chars and path.weight else 0.0
        )
        scores.append(
            non_link_ratio * length_score * (1 + punct_score / max_punct_score)
        )
    return scores


def scored_blocks(page: str) -> list[ScoredBlock]:
    """Return all visible blocks of a page with their scores, in document order."""
    elements, blocks = parse_page(page, is_muted)
    if not blocks:
        return []
    paths, path_ids = aggregate(elements, blocks)
    scores = fuse_path_scores(paths)
    max_score = max(scores) or 1.0
    normalized_scores = [
        score * (HEADLINE_WEIGHT if path.tag == "h1" else 1) / max_score
        for path, score in zip(paths, scores)
    ]
    return [
        ScoredBlock(
            position, block.element.tag, path_id, normalized_scores[path_id], block.text
        )
        for position, (block, path_id) in enumerate(zip(blocks, path_ids))
    ]


def main_text(page: str, threshold: float = THRESHOLD) -> str:
    """Return the text of the blocks that score above ``threshold``, in document order and separated by blank lines."""
    return "\n\n".join(
        block.text for block in scored_blocks(page) if block.score > threshold
    )


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add or overwrite a ``text`` column with the ``main_text`` of each page's full ``html``.

    The text is empty for null or empty pages and for pages with only links or boilerplate. A lower ``threshold`` keeps
    more text. Paths with equal scores are kept or dropped together. All rows (including duplicates) and other columns
    are preserved, and empty input yields empty output. Time and memory are linear in page size at any nesting depth.
    """
    if not 0 <= threshold < 1:
        raise ValueError(
            "the threshold is a share of the best score, from 0 to under 1"
        )
    return pages.withColumn(
        "text", map_texts("html", partial(main_text, threshold=threshold), pa.string())
    )


def score_blocks(pages: DataFrame) -> DataFrame:
    """Explode each page into one row per block, replacing ``html`` with ``place, tag, path, score, text``.

    The main text at any threshold consists of the blocks that score above it, so one pass is enough to tune the
    threshold, debug why a block was dropped, or handle headings and list items separately. Only headlines can score
    above 1, and blocks on the same path have equal scores. Null or empty pages produce no rows, and duplicate pages
    produce duplicate rows. Pages are not truncated. Other columns pass through unless they collide with an output
    column, and empty input yields empty output.
    """
    with_blocks = pages.withColumn(
        "html", map_texts("html", scored_blocks, pa.list_(_SCORED_BLOCK_TYPE))
    )
    return (
        with_blocks.drop(*ScoredBlock._fields).select("*", inline("html")).drop("html")
    )
