"""Parse HTML into a flat list of text blocks, split at block-level tags."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabwright.llm.batches import make_text_udf

BLOCKS_SCHEMA = """array<struct<
    text: string, words: int, link_density: double, heading: int, in_article: int, in_chrome: int
>>"""

# HTML elements grouped by their effect on text. Any element not inline or hidden ends a block.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CHROME_TAGS = frozenset("aside dialog footer header menu nav".split())
_AUTO_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())

# Keywords in a class, id or role that mark an element as article content or page chrome.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CHROME_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
_PAGE_STATE_PATTERN = re.compile("(has|no|with|layout|category|tag)[-_]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class _ElementContext(NamedTuple):
    """An open element and the flags for its text, including those inherited from ancestors."""

    tag: str = ""
    unseen: bool = False
    link: bool = False
    heading: bool = False
    in_article: bool = False
    in_chrome: bool = False
    in_form: bool = False


class _TextBlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple] = []
        self._places = [_ElementContext()]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if _is_block_tag(tag):
            self._end_block()
        innermost = self._places[-1].tag
        if innermost == tag in _AUTO_CLOSED_TAGS or (
            innermost == "p" and _is_block_tag(tag)
        ):
            self.handle_endtag(innermost)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._places.append(_child_context(self._places[-1], tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if _is_block_tag(tag):
            self._end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._places.pop().tag
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        context = self._places[-1]
        if not context.unseen:
            self._pieces.append(data)
            self._linked += len(data.split()) if context.link else 0

    def close(self) -> None:
        super().close()
        self._places = [context for context in self._places if not context.unseen]
        self._end_block()

    def _end_block(self) -> None:
        context = self._places[-1]
        if context.unseen:
            return
        if words := "".join(self._pieces).split():
            flags = map(
                int,
                (
                    context.heading,
                    context.in_article,
                    context.in_chrome or context.in_form,
                ),
            )
            link_density = min(self._linked / len(words), 1.0)
            self.blocks.append((" ".join(words), len(words), link_density, *flags))
        self._pieces, self._linked = [], 0


def extract_text_blocks(html: Column | str) -> Column:
    """Extract each page's text blocks in document order. A null page yields an empty array.

    Character references are decoded, and whitespace, including ``<br>``, is collapsed to single
    spaces. Unclosed and misnested tags are tolerated. Content a browser would hide is skipped.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(BLOCKS_SCHEMA))

    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_blocks(page or "") for page in pages.to_pylist()], arrow_type
        )

    return make_text_udf(parse_pages, BLOCKS_SCHEMA)(make_valid_utf8(html))


def _parse_blocks(page: str) -> list[tuple]:
    parser = _TextBlockParser()
    # HTMLParser may raise on "<![" (a comment to browsers) and on overlong numeric references.
    page = re.sub("&#0*([0-9]{1,9})[0-9]*", r"&#\1", page)
    parser.feed(page.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
    parser.close()
    return parser.blocks


def _is_block_tag(tag: str) -> bool:
    return tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS


def _child_context(
    parent: _ElementContext, tag: str, attributes: dict[str, str | None]
) -> _ElementContext:
    """Derive an element's context from its parent's.

    An article resets ``in_form``, because some sites wrap the entire page in a form.
    """
    hints = _extract_semantic_hints(tag, attributes)
    is_article = tag in ("article", "main") or not hints.isdisjoint(_ARTICLE_WORDS)
    is_header = tag == "header" or "header" in hints
    is_chrome = (
        not (parent.in_article or is_article) if is_header else tag in _CHROME_TAGS
    )
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    return _ElementContext(
        tag,
        unseen=parent.unseen or tag in _HIDDEN_TAGS or bool(is_hidden),
        link=parent.link or (tag == "a" and "href" in attributes),
        heading=parent.heading or tag in _HEADING_TAGS,
        in_article=parent.in_article or is_article,
        in_chrome=tag != "main"
        and (parent.in_chrome or is_chrome or bool(hints & _CHROME_WORDS)),
        in_form=tag == "form" or (parent.in_form and not is_article),
    )


def _extract_semantic_hints(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Extract keywords from a block element's attributes, skipping names that describe the page."""
    if not attributes or not _is_block_tag(tag) or tag in ("html", "body", "main"):
        return set()
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
    )
    hints = (name for name in names.split() if not _PAGE_STATE_PATTERN.match(name))
    return {
        word.lower()
        for name in hints
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
    }
