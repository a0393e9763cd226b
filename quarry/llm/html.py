"""Extract the main text of web pages with block rules in two passes.

A page is cut into blocks of text at its block elements.  The first pass
decides clear cases: blocks in menus, headers, footers, forms and the like or
full of links are left out, long blocks with enough function words are kept.
In the second pass each undecided block takes the label of the nearest decided
block of running text in its part of the page.  A name such as "sidebar" leaves
an element out only if it holds neither an article nor long running text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_code

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset("""
a an and are as at be by for from has he in is it its of on or that the this to was were will with not you
aber als am an auf aus bei das dem den der des die ein eine einen er es für im in ist mit nicht sich sie und von war wie zu
au aux avec ce dans de des du elle en est et il je la le les mais ne ou par pas pour que qui sur un une
al como con de del el en es esta la las lo los no para pero por que se sin su un una y
""".split())
# Elements that never hold the main text.
OUTSIDE = frozenset("nav footer aside form button select dialog menu head figcaption label fieldset".split())
# Names in class, id or role that mark such a part: what never is the main text, and places that may also hold it.
NEVER = (r"(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|cookies?|consent|gdpr|newsletter|subscribe|comments?|disqus|replies|related|recommend[a-z]*)")
PLACE = (r"(?:banner|notice|popup|modal|sidebar|side|menu|nav[a-z]*|breadcrumbs?|footer|header|masthead|share|sharing|social|toolbar|widget|login|search)")
_BEFORE = r"(?:(?:site|main|global|top|bottom|left|right|primary|secondary|mobile|desktop|sticky|google|user|blog)[-_]+)*"
_AFTER = (rf"(?:[-_]+(?:{NEVER}|{PLACE}|bar|box|list|block|section|area|container|wrapper|wrap|inner|content|links?|items?|posts?|articles?|stories"
          r"|form|buttons?|icons?|unit|slot|overlay|message|signup|thread|feed|primary|secondary|left|right|top|bottom|[0-9]+))*")
MARKED = re.compile(rf"{_BEFORE}(?:({NEVER})|({PLACE})){_AFTER}", re.I)
NAMES = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())  # their names repeat their titles
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|textarea|title)\b.*?(?:</\1\s*>|\Z)"""
                   r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.I | re.S)
WORD = re.compile(r"[^\W\d_]+")

SHORT, LONG = 70, 140  # characters
RUNNING = 500  # characters of running text that outweigh an element's name
FEW_LINKS, ENOUGH_WORDS = 0.33, 0.15  # shares of characters in links and of function words
SENTENCE = re.compile(r"""[^\W\d_]["'”»’)]*(?:[.!?…](?=\s|$)|[。！？।])""")  # a sentence's end, in any language
DENSE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")  # characters that say as much as three letters


@lru_cache(maxsize=4096)
def _mark(names: str) -> str:
    """What the names of an element say: "never" the main text, a "place" beside it, or nothing."""
    marks = [m for m in map(MARKED.fullmatch, names.split()) if m]
    return "never" if any(m[1] for m in marks) else "place" if marks else ""


def _named(tag: str, attributes: str) -> str:
    if not attributes or tag in HEADINGS:
        return ""
    return _mark(" ".join(m[m.lastindex] for m in NAMES.finditer(attributes)))


def _blocks(page: str) -> list[tuple[str, float, bool, int, bool]]:
    """(text, share in links, left out, part of the page, inside the article) of each block with text."""
    spared: set[int] = set()
    while True:  # each turn spares further elements
        found, places, held = _cut(page, spared)
        running: dict[int, int] = {}
        for (text, links, *_), place in zip(found, places):
            if place >= 0 and _decide(text, links, False):
                running[place] = running.get(place, 0) + len(text)
        held |= {place for place, size in running.items() if size >= RUNNING}
        if not held:
            return found
        spared |= held


def _cut(page: str, spared: set[int]) -> tuple[list[tuple[str, float, bool, int, bool]], list[int], set[int]]:
    """The blocks, where the place begins that leaves each out (or -1), and the places that hold an article.

    Places in ``spared`` leave nothing out.
    """
    found, places, held, pieces, linked = [], [], set(), [], 0
    out_tag, out_depth, links, part, article, place = "", 0, 0, 0, 0, -1

    def close():
        nonlocal pieces, linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            found.append((text, linked / max(1, sum(map(len, pieces))), bool(out_tag), part, article > 0))
            places.append(place if out_tag else -1)
        pieces, linked = [], 0

    def add(text: str):
        nonlocal linked
        if text:
            pieces.append(text)
            linked += len(text) if links else 0

    at = 0
    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        ends = token[2] == "/"
        if tag == "br":
            pieces.append(" ")
            continue
        if tag in BLOCKS:
            close()
        if out_tag == "p" and tag in BLOCKS:  # a paragraph ends where the next block begins
            out_tag = ""
        if tag == "a":
            links = 0 if ends else 1
        elif tag in ("article", "main"):
            article = max(0, article + (-1 if ends else 1))
            part += 1
            if out_tag and place >= 0 and not ends:
                held.add(place)
        if out_tag:
            if tag == out_tag:
                out_depth += -1 if ends else 1
                if not out_depth:
                    close()
                    out_tag = ""
        elif not ends and tag not in EMPTY and tag not in ("html", "body", "article", "main"):
            named = _named(tag, token[4])
            always = tag in OUTSIDE or tag == "header" and not article or named == "never" or HIDDEN.search(token[4])
            if always or named and token.start() not in spared:
                close()
                out_tag, out_depth, place = tag, 1, -1 if always else token.start()
    add(page[at:])
    close()
    return found, places, held


def _decide(text: str, links: float, out: bool) -> bool | None:
    """First pass: keep, leave out or None for undecided."""
    if out or links > FEW_LINKS:
        return False
    size = len(text) + 2 * len(DENSE.findall(text))
    if size < SHORT:
        return None
    words = WORD.findall(text.lower())
    share = sum(w in FUNCTION_WORDS for w in words) / max(1, len(words))
    if share >= ENOUGH_WORDS or size >= LONG and share >= ENOUGH_WORDS / 2:
        return True
    # Sentences without known function words are those of another language.
    sentences = len(SENTENCE.findall(text))
    return True if (sentences > 1 or size >= LONG) and sentences * LONG * 2 >= size else None


def main_text(page: str | None) -> str:
    """The kept blocks in page order, joined by one space."""
    blocks = _blocks(page or "")
    labels = [_decide(text, links, out) for text, links, out, _, _ in blocks]
    near: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last = None
        for i in order:
            if labels[i] is not None:
                # What a menu or an advert stands beside may be anything, and so may a list of links in an article.
                last = i if labels[i] or not (blocks[i][2] or blocks[i][4]) else last
            elif last is not None and blocks[last][3] == blocks[i][3]:
                near[i].append((abs(i - last), labels[last]))
    kept = []
    for (text, _, _, _, article), label, around in zip(blocks, labels, near):
        if label is None:  # of two neighbours equally near, the one that is kept counts
            label = min(around, key=lambda n: (n[0], not n[1]))[1] if around else article
        if label:
            kept.append(text)
    return " ".join(kept)


def _extract(batches):
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page as page_id, url, text and n_chars.

    A page that is null, empty or all menu gives an empty text.  Every row
    gives one row, repeated ones too.
    """
    ship_code(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
