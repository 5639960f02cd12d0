"""The main text of web pages, found with a style tree of each site.

All pages of a host are merged into one tree. A node of it is a place where pages of that site
have an element, and remembers what they have there: the elements within and the text. If
hardly two pages have the same, the place is important; menus, notices and footers look alike
everywhere, which shows as low entropy. A branch of a page goes if all of its places are
unimportant, and so do elements that are no article text by their tag, role or name, which
also covers sites with few pages and reader comments.

The tree is a table with a row for each place and content, counted on the cluster, and only
the hashes of a page's unimportant places are brought back to the page.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tablelab.llm.markup import Page
from tablelab.llm.stored import stored
from tablelab.llm.words import text_slices
from tablelab.operators.skew import join_groups

#: A place is unimportant if its entropy is below this share of the largest possible.
IMPORTANCE = 0.4
#: Pages that must have a place before it can be unimportant.
MIN_PAGES = 5
#: The host ends at "/", "?" or "#".
_HOST = r"(?s)^.*?://([^/?#]*)"


def _key(host: str, html: str) -> int:
    """Names equal pages of one host."""
    return int(np.uint64(xxhash.xxh64_intdigest(f"{host}\n{html}")).view(np.int64))


def style_places(pages: DataFrame) -> DataFrame:
    """One row per distinct page of a host and place of its style tree: ``page``, ``place``, ``content``.

    ``pages`` has the columns ``host`` and ``html``. Elements that hold the text of a marked
    article can't go and are left out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            rows = {}
            for host, html in zip(part["host"].to_pylist(), part["html"].to_pylist()):
                key = _key(host, html)
                if host and key not in rows:
                    page = Page(html)
                    places = zip(page.places(host), page.holds_prose())
                    rows[key] = [(key, *place) for place, holds in places if not holds]
            flat = [row for places in rows.values() for row in places]
            columns = list(zip(*flat)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(columns[0], pa.int64()),
                    *(pa.array(np.array(c, np.uint64).view(np.int64)) for c in columns[1:]),
                ],
                ["page", "place", "content"],
            )

    return pages.mapInArrow(read, "page bigint, place bigint, content bigint").distinct()


def unimportant_places(places: DataFrame, importance: float, min_pages: int) -> DataFrame:
    """The places at which pages differ little.

    The importance of a place is the entropy of what pages have there, as a share of what it
    would be if no two pages had the same.
    """
    counts = places.groupBy("place", "content").agg(F.count(F.lit(1)).alias("n"))
    pages = F.sum("n")
    entropy = F.log(pages) - F.sum(F.col("n") * F.log("n")) / pages
    return (
        counts.groupBy("place")
        .agg(pages.alias("pages"), F.round(entropy, 9).alias("entropy"))
        .where((F.col("pages") >= min_pages) & (F.col("entropy") < importance * F.log("pages")))
        .select("place")
    )


def page_text(html: str, host: str, unimportant: set[int]) -> str:
    """The main text of a page, given the unimportant places of its site."""
    page = Page(html)
    if not unimportant:
        return page.text(page.apart)
    holds = page.holds_prose()
    common = [
        place in unimportant and not held for (place, _), held in zip(page.places(host), holds)
    ]
    for node in range(len(common) - 1, 0, -1):
        common[page.parents[node]] &= common[node] or page.apart[node]
    text = page.text([a or c for a, c in zip(page.apart, common)])
    # A page without a marked article that is like others as a whole isn't a frame of nothing.
    return text or page.text(page.apart) if not any(holds) else text


def main_texts(
    pages: DataFrame,
    importance: float = IMPORTANCE,
    min_pages: int = MIN_PAGES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """The main text of each page, without what surrounds it on the pages of its site.

    Returns one row per input row: ``id_col``, ``url_col`` and ``text``. Character references
    are decoded, white space within a block is one space, and blocks are joined by line ends in
    page order. Everything is a block that browsers don't show within a line; ``<br>`` counts
    as white space. Within a marked article, paragraphs, headings, lists and tables stay however
    often they occur.

    A page with null or empty ``html`` has an empty text. Pages with a null ``url_col`` or
    without a host belong to no site, so only the tags and names of their elements count. Equal
    pages of a host count once in its tree. Repeated rows stay, an empty table gives an empty
    result, and other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), _HOST, 1))
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        host.alias("host"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    places = stored(style_places(rows.select("host", "html")))
    common = unimportant_places(places, importance, min_pages)
    found = (
        join_groups(places.select("page", "place"), common, ["place"])
        .groupBy("page")
        .agg(F.collect_list("place").alias("places"))
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pages travel compressed."""
        for part in text_slices(batches, "html"):
            hosts, texts = part["host"].to_pylist(), part["html"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    part["id"],
                    part["url"],
                    part["host"],
                    pa.array(map(_key, hosts, texts), pa.int64()),
                    pa.array([zlib.compress(t.encode(), 1) for t in texts], pa.binary()),
                ],
                ["id", "url", "host", "page", "packed"],
            )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "packed"):
            texts = [
                page_text(zlib.decompress(packed).decode(), host, {p % 2**64 for p in places or ()})
                for packed, host, places in zip(*(part[c].to_pylist() for c in ("packed", "host", "places")))
            ]
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["url"], pa.array(texts, pa.string())], ["id", "url", "text"]
            )

    packed = rows.mapInArrow(pack, f"id {kind}, url string, host string, page bigint, packed binary")
    return (
        join_groups(packed, found, ["page"], "left")
        .mapInArrow(extract, f"id {kind}, url string, text string")
        .withColumnsRenamed({"id": id_col, "url": url_col})
    )
