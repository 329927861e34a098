"""Main text of web pages by two passes of block rules.

The page is cut into blocks at block-level tags. The first pass decides the
clear cases from each block's length, share of link text and share of stop
words, inside the page's article and outside. Short or unusual blocks stay open;
the second pass keeps them in the article, and elsewhere gives them the label of
the nearest decided blocks around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import add_fields, quoted

# The commonest words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have he in is it its not of on or that the they this to was were which will with you "
    "aber als am an auch auf aus bei das dem den der des die ein eine einer es für ich im ist mit nicht sich sie sind und von war wie zu zum "
    "au aux avec ce ces dans de des du elle en est et il la le les leur mais ne nous ou par pas pour plus qui que se son sur un une "
    "al como con del el ella en es esta están la las lo los más no o para pero por que se sin su sus un una y".split()
)
# Tags that end a block; all others lie within one.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Parts of a page that hold its main text, and parts that never do.
MAIN_TAGS = frozenset(["article", "main"])
SIDE_TAGS = frozenset("aside button dialog footer form head header menu nav select".split())
# Classes, ids and roles of such parts: names made of these words alone, as "sidebar" or "cookie-banner" but not "has-sidebar".
SIDE_WORD = r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|reply|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
SIDE_NAMES = re.compile(rf"{SIDE_WORD}(?:[_-]+{SIDE_WORD})*", re.I)
# A quote opens a value only after an equals sign, and a tag that nothing closes runs to the end of the page.
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*)?|[^>=])*+)(?:>|\Z)|([^<]+|<)",
    re.S | re.I,
)
ATTRIBUTES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

SHORT, LONG, MOST_LINKS, FEW_STOP_WORDS = 70, 200, 0.5, 0.1


@dataclass
class Block:
    text: str
    linked: int  # characters of link text
    part: int  # number of the page part that it lies in
    main: bool  # inside the page's article or main part
    side: bool  # inside a part that never holds main text
    heading: bool


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in order."""
    found: list[Block] = []
    pieces: list[str] = []
    linked = 0
    open_tags: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
    parts, in_link = 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            found.append(Block(text, linked, *open_tags[-1][1:], open_tags[-1][0] in HEADINGS))
        pieces.clear()
        linked = 0

    for token in TOKENS.finditer(html):
        _, ending, tag, attributes, text = token.groups()
        if text is not None:
            pieces.append(text)
            linked += len(" ".join(unescape(text).split())) if in_link else 0
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not ending
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCK_TAGS:
            close()
            in_link = False
            if ending:
                depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), None)
                if depth:
                    del open_tags[depth:]
            elif tag not in EMPTY_TAGS and tag != "p":
                _, part, main, side = open_tags[-1]
                names = " ".join(a or b or c for _, a, b, c in ATTRIBUTES.findall(attributes)).split()
                if tag in MAIN_TAGS or tag in ("html", "body"):
                    names = []  # they tell what else the page has
                # Within the main text, a header holds its title.
                aside = any(n.lower() != "header" or not main for n in [tag] * (tag in SIDE_TAGS) + list(filter(SIDE_NAMES.fullmatch, names)))
                if aside or tag in MAIN_TAGS or tag in ("div", "section", "td"):
                    parts += 1
                    part = parts
                open_tags.append((tag, part, main or tag in MAIN_TAGS, side or aside))
    close()
    return found


def first_label(block: Block) -> bool | None:
    """True for main text, False for anything else, None where the block alone doesn't tell."""
    if block.side:
        return False
    size = len(block.text)
    if block.linked > MOST_LINKS * size:
        return None if block.main and block.heading else False
    if size < SHORT:
        return None
    words = [w.strip(".,;:!?()\"'").lower() for w in block.text.split()]
    if sum(w in STOP_WORDS for w in words) >= FEW_STOP_WORDS * len(words):
        return True
    return None if block.main or size < LONG else False


def main_text(html: str) -> str:
    """The blocks of main text, one per line."""
    found = blocks(html)
    labels = [first_label(b) for b in found]
    inside = sum(len(b.text) for b, label in zip(found, labels) if b.main and label is not False)
    outside = sum(len(b.text) for b, label in zip(found, labels) if not b.main and label)
    if inside > outside:
        # The article holds most of the text, so that a few sentences elsewhere are rarely part of it.
        labels = [None if label and not b.main and len(b.text) < LONG else label for b, label in zip(found, labels)]
    # Decided neighbours count within the same part of the page only.
    near = [False] * len(found)
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        decided: dict[int, bool] = {}
        for i in order:
            if labels[i] is not None:
                decided[found[i].part] = labels[i]
            near[i] |= decided.get(found[i].part, False)
    return "\n".join(b.text for b, label, by in zip(found, labels, near) if label or label is None and (b.main or by))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the page's main text, and ``n_chars``, its code points, to each page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line ends. A null or empty page, or one
    without main text, has an empty text. Repeated pages are extracted alike;
    columns named like the new ones give way.
    """

    @F.arrow_udf("text string, n_chars long")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [main_text(h or "") for h in batch.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["text", "n_chars"])

    return add_fields(pages, extracted(quoted(html)), ["text", "n_chars"])
