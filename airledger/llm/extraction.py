"""Main-text extraction from HTML using smoothed text-to-tag ratios.

Based on Weninger et al., "CETR: Content Extraction via Tag Ratios". Lines correspond to block
elements rather than source lines, so minified pages also work. Clustering finds text-dense lines,
and their whole enclosing region is kept to preserve headings and one-word paragraphs.
"""

import math
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.blocks import map_blocks
from airledger.llm.corpus import text_or_empty
from airledger.llm.html_lines import Container, Line, LineReader

# Prose blocks are never classified as menus, even if they contain only a link.
_PROSE_BLOCKS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_MENU_LINK_DENSITY = 0.6
# Minimum fraction of a region's dense text for a subtree to count as comparable to the rest.
_COMPARABLE_TEXT_RATIO = 0.45


def extract_main_text(pages: DataFrame, *, sigma: float = 1.0) -> DataFrame:
    """Extract the main ``text`` from each page's ``html``, keeping its ``page_id`` and ``url``.

    Returns one row per input row, including duplicates and rows with nulls. Null, empty and
    textless pages produce an empty string. Malformed HTML is parsed on a best-effort basis, and
    long pages are not truncated.

    Args:
        sigma: the standard deviation of the Gaussian smoothing kernel, in lines.
    """

    def extract(block: pa.RecordBatch) -> dict:
        texts = [extract_page_text(html, sigma) for html in block["html"].to_pylist()]
        return {"page_id": block["page_id"], "url": block["url"], "text": texts}

    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html"),
    )
    return map_blocks(
        rows, extract, "page_id long, url string, text string", sized_by="html"
    )


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Return a page's main text, one block per line, with whitespace collapsed in each block."""
    reader = LineReader()
    reader.read(html)
    lines = reader.lines
    ratios = np.array([_text_to_tag_ratio(line) for line in lines])
    if not ratios.any():
        return ""
    # Log-transform the ratios so that one huge paragraph does not form its own cluster.
    smoothed = gaussian_smooth(np.log1p(ratios), sigma)
    threshold = min(two_means_threshold(smoothed), smoothed[ratios > 0].max())
    dense_mask = ((smoothed >= threshold) & (ratios > 0)).tolist()

    dense_lines = [line for line, is_dense in zip(lines, dense_mask) if is_dense]
    region = _find_content_container(reader.containers, lines, dense_lines)
    content_containers = {region}
    for container in reader.containers:
        if container.parent in content_containers:
            content_containers.add(container)

    def is_content(pair: tuple[Line, bool]) -> bool:
        line = pair[0]
        return (
            line.container in content_containers
            and not line.is_furniture
            and not _is_menu(line)
        )

    # If no wrapper element delimits the article, keep only runs that contain a dense line.
    has_wrapper = region.kind[0] not in ("html", "body")
    runs = (
        list(run)
        for is_content_run, run in groupby(zip(lines, dense_mask), is_content)
        if is_content_run
    )
    selected_runs = (
        run for run in runs if has_wrapper or any(is_dense for _, is_dense in run)
    )
    return "\n".join(line.text for run in selected_runs for line, _ in run)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weighted = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return weighted[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper 2-means cluster, with the lower centroid fixed at zero.

    Fixing that centroid allows an empty lower cluster when a page contains only article text.
    """
    descending = np.sort(values)[::-1]
    explained_sum_squares = descending.cumsum() ** 2 / np.arange(1, len(values) + 1)
    return descending[explained_sum_squares.argmax()]


def _text_to_tag_ratio(line: Line) -> float:
    if line.is_furniture or _is_menu(line):
        return 0.0
    return max(len(line.text) - line.link_chars, 0) / max(line.tags, 1)


def _is_menu(line: Line) -> bool:
    return (
        line.block not in _PROSE_BLOCKS
        and line.link_chars > _MENU_LINK_DENSITY * len(line.text)
    )


def _find_content_container(
    containers: list[Container], lines: list[Line], dense_lines: list[Line]
) -> Container:
    """Find the innermost container enclosing the article, descending by dense text weight.

    A subtree with an ``article`` element is preferred only if its dense text is comparable to the
    rest, or if it has the only headline and several dense paragraphs, e.g. a story above comments.
    """
    weights = Counter()
    paragraph_counts = Counter()
    children = defaultdict(list)
    for line in dense_lines:
        weights[line.container] += len(line.text)
        paragraph_counts[line.container] += line.block == "p"
    with_title = {
        line.container
        for line in lines
        if line.block == "h1" and _text_to_tag_ratio(line)
    }
    with_prose = with_title | {
        line.container for line in dense_lines if line.block in _PROSE_BLOCKS
    }
    with_article = {
        container for container in containers if container.kind[0] == "article"
    }
    for container in reversed(containers[1:]):
        if weights[container]:
            weights[container.parent] += weights[container]
            paragraph_counts[container.parent] += paragraph_counts[container]
            children[container.parent].append(container)
            for flagged in (with_title, with_article):
                if container in flagged:
                    flagged.add(container.parent)

    def is_main_article(child: Container) -> bool:
        text_ratio = weights[child] / weights[child.parent]
        titled_children = [
            sibling for sibling in children[child.parent] if sibling in with_title
        ]
        if child not in with_title and child.parent in with_title:
            return text_ratio > 1 - _COMPARABLE_TEXT_RATIO
        return text_ratio >= _COMPARABLE_TEXT_RATIO or (
            titled_children == [child] and paragraph_counts[child] > 1
        )

    region = containers[0]
    while region.kind[0] != "article" and (candidates := children[region]):
        article_children = [child for child in candidates if child in with_article]
        titled_children = [
            child for child in article_children or candidates if child in with_title
        ]
        preferred = titled_children or article_children
        if article_children and len(preferred) == 1 and is_main_article(preferred[0]):
            region = preferred[0]
            continue
        largest = max(candidates, key=weights.get)
        is_repeated = sum(child.kind == largest.kind for child in candidates) > 1
        lacks_majority = 2 * weights[largest] <= weights[region]
        if (
            region in with_prose
            or lacks_majority
            or (largest not in titled_children and (titled_children or is_repeated))
        ):
            break
        region = largest
    return region
