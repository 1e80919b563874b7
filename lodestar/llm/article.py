"""Main text of web pages by scoring the element tree.

Each paragraph passes points for its length and commas, less its share of link
text, to the elements around it. The element with most points, discounted by its share of link text, holds
the article. Without an article element around it, all else that isn't marked as
an aside is kept too, unless it is mostly links.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.markup import Page, name_words, read_page
from lodestar.llm.words import by_bytes

# Elements that never belong to an article, and words of a class, id or role that say the same.
ASIDE = frozenset("nav aside footer form button select textarea dialog menu".split())
ASIDE_NAMES = frozenset("""ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr login
    menu modal nav navbar navigation newsletter notice notification pagination pager popup promo promotion
    recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split())
# Those of parts that can outweigh a short article: only a page title shows that one is the page's wrapper.
WORDY_NAMES = frozenset("""alert banner comment comments consent cookie cookies dialog discussion disqus gdpr login
    modal newsletter notice notification popup replies respond signup subscribe""".split())
# Whole ids of such parts within an article, where other ids are mostly anchors named after a heading.
ASIDE_IDS = frozenset("comments disqus_thread related-posts respond sidebar".split())
HEADER = "header"  # a page's header, not an article's
ARTICLE = frozenset(("article", "main"))
PARAGRAPH = frozenset("p pre blockquote li td th dt dd figcaption h1 h2 h3 h4 h5 h6".split())
LINKS = 0.5  # share of link text from which a part beside the article is a list of links
HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
WRAPPERS = frozenset("form div section table tbody tr td center".split())


def _marked(page: Page) -> list[bool]:
    """For each element, whether its tag, class, role or id names a part that isn't the article."""
    marked, inside = [False], [False]
    for e in page.elements[1:]:
        names = e.names
        if inside[e.parent]:
            named = e.tag == "div" and "section" not in names and e.id.lower() in ASIDE_IDS
        else:
            names = names | name_words(e.id) if e.id and e.tag not in PARAGRAPH else names
            named = e.tag == HEADER or HEADER in names
        body = e.tag in ARTICLE or e.tag in ("html", "body")
        marked.append(e.tag in ASIDE or not body and (named or not names.isdisjoint(ASIDE_NAMES)))
        inside.append(inside[e.parent] or e.tag in ARTICLE)
    return marked


def _under(page: Page, marked: list[bool]) -> list[bool]:
    """For each element, whether it or one around it is marked."""
    under = [False]
    for e, own in zip(page.elements[1:], marked[1:]):
        under.append(under[e.parent] or own)
    return under


def _aside(page: Page) -> list[bool]:
    """For each element, whether it lies in a part that isn't the article.

    A mark doesn't count on what holds the article element, or most of the text
    that isn't linked: that is a wrapper, such as a form around the whole page.
    """
    elements, marked = page.elements, _marked(page)
    under = _under(page, marked)
    if not any(marked):
        return under
    plain, titled, free = [0] * len(elements), [e.tag == "h1" for e in elements], 0
    for b in page.blocks:
        worth = max(0, len(b.text) - b.linked)
        plain[b.element] += worth
        free += 0 if under[b.element] else worth
    for i in range(len(elements) - 1, 0, -1):
        plain[elements[i].parent] += plain[i]
        titled[elements[i].parent] |= titled[i]
    # Comments and teasers can be article elements too, within marked parts.
    bodies = [i for i, e in enumerate(elements) if e.tag in ARTICLE and plain[i]]
    chief = max([i for i in bodies if elements[i].tag == "main" or not under[i]]
                or [i for i in bodies if plain[i] > free], key=plain.__getitem__, default=0)
    at = chief
    while at:
        marked[at] = False
        at = elements[at].parent
    within = [not chief]
    for i, e in enumerate(elements[1:], 1):
        within.append(i == chief or within[e.parent])
        if marked[i] and within[i] and 2 * plain[i] > plain[chief] and e.tag in WRAPPERS:
            marked[i] = not titled[i] and not WORDY_NAMES.isdisjoint(e.names | name_words(e.id))
    return _under(page, marked)


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by empty lines; empty if there is none."""
    page = read_page(html)
    parents = [e.parent for e in page.elements]
    aside = _aside(page)
    blocks = [b for b in page.blocks if not aside[b.element]]
    if not blocks:
        return ""
    points, chars, linked = ([0.0] * len(parents) for _ in range(3))
    for b in blocks:
        worth = (1 + b.text.count(",") + min(len(b.text) / 100, 3)) * max(0, 1 - b.linked / len(b.text))
        chars[b.element] += len(b.text)
        linked[b.element] += b.linked
        at = parents[b.element] if page.elements[b.element].tag in PARAGRAPH else b.element
        for share in (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12):
            points[at] += worth * share
            if not at:
                break
            at = parents[at]
    last = list(range(len(parents)))
    for i in range(len(parents) - 1, 0, -1):
        chars[parents[i]] += chars[i]
        linked[parents[i]] += linked[i]
        last[parents[i]] = max(last[parents[i]], last[i])
    density = [min(a / b, 1) if b else 0 for a, b in zip(linked, chars)]
    score = [p * (1 - d) for p, d in zip(points, density)]
    best = max(range(len(score)), key=score.__getitem__)
    at = best
    while at and page.elements[at].tag not in ARTICLE:
        at = parents[at]
    if at:
        return "\n\n".join(b.text for b in blocks if at <= b.element <= last[at])
    around, at = set(), best
    while at:
        at = parents[at]
        around.add(at)
    # Beside the best element and those around it, only lists of links are left out.
    kept = [best not in around]
    for i, e in enumerate(page.elements[1:], 1):
        kept.append(i == best or i not in around and (
            kept[e.parent] if e.parent not in around else e.tag in HEADING or density[i] < LINKS))
    return "\n\n".join(b.text for b in blocks if kept[b.element] or (
        b.element in around and b.linked < LINKS * len(b.text)))


def extract_articles(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every page and its main ``text``; empty for null and empty pages."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "__html"):
            texts = [main_text(html) if html else "" for html in batch.column(len(keep)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*keep, "text"])

    schema = pages.select(*keep, F.lit("").alias("text")).schema
    return pages.select(*keep, F.col("html").alias("__html")).mapInArrow(extract, schema)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """What does each page say, without its menus, notices and adverts?"""
    found = extract_articles(spark.read.parquet(f"{data_dir}/pages.parquet"), ["page_id", "url"])
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
