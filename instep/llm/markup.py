"""Extract text lines from an HTML page and classify them as main content or boilerplate."""

import re
from collections import Counter, defaultdict
from html import unescape
from typing import NamedTuple

# Elements whose start and end tags both break the line.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol
    option p pre section select summary table td th tr ul""".split()
)
# Elements with no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements implicitly closed by a sibling with the same tag.
_SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
# Elements that contain prose.
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
# Tags and class, id or role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice popup promo related share sidebar social sponsor sponsored
    subscribe""".split()
)
# Tokens that only qualify a boilerplate token by part or position, as in site-footer or ad-slot.
_QUALIFIERS = frozenset(
    """area article articles bar block body bottom box button buttons container form global icons
    inner item items left links list main page panel post posts primary reader right secondary
    section site slot stories text top unit user widget wrapper""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
    |(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# A class such as has-sidebar or tag-social describes an element's content, not the element.
_DESCRIBING_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_][\w-]+")
_LETTER = re.compile(r"\w")
_LONG_NUMBER = re.compile(r"&#([0-9]{8,})")


class Line(NamedTuple):
    """The text of one block. ``is_main`` is None if the markup is inconclusive."""

    text: str
    is_main: bool | None


class _Article(NamedTuple):
    """An ``article`` element's position, and whether it is in boilerplate or another article."""

    position: int
    in_furniture: bool
    is_nested: bool


class _Element(NamedTuple):
    """Parser state for an open element.

    ``in_furniture`` flags boilerplate and ``in_doubt`` flags possible boilerplate. Inside an
    article, these flags reflect only the markup within that article.
    """

    tag: str = ""
    block: str = ""
    in_main: bool = False
    article: _Article | None = None
    form: int | None = None
    in_prose: bool = False
    in_furniture: bool = False
    in_doubt: bool = False
    in_link: bool = False


_Block = tuple[str, _Element]


def _decoded(text: str) -> str:
    """Decode HTML character references, including numeric references of any length.

    Long numbers are truncated to eight significant digits, which is already outside Unicode.
    """
    if "&" not in text:
        return text
    return unescape(
        _LONG_NUMBER.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _attribute_tokens(attributes: str, names: tuple[str, ...]) -> list[set[str]]:
    """Tokenize each value of the named attributes, treating a hidden element as a popup."""
    labels = []
    for name, value in _ATTRIBUTE.findall(attributes.lower()):
        if name in names:
            labels += _DESCRIBING_CLASS.sub("", value).split()
        elif name == "hidden":
            labels.append("popup")
    return [set(re.findall("[a-z]+", label)) for label in labels]


def _create_child_element(
    parent: _Element, tag: str, attributes: str, position: int
) -> _Element:
    """Derive an element's state from its parent, tag and attributes.

    An attribute value with a boilerplate token marks the element as boilerplate if all its other
    tokens are qualifiers, and as possible boilerplate otherwise.
    """
    if tag in ("html", "body", "main"):
        return _Element(tag, tag, in_main=tag == "main")
    if tag == "article":
        article = _Article(position, parent.in_furniture, parent.article is not None)
        parent = _Element(in_main=parent.in_main, article=article)
    is_block = tag in _BLOCK_TAGS
    outside_content = not (parent.in_main or parent.article)
    is_boilerplate = tag in _BOILERPLATE_TAGS or (outside_content and tag == "header")
    maybe_boilerplate = parent.in_doubt
    # In prose, an inline element's class describes what it refers to, not the element itself.
    if attributes and (is_block or not parent.in_prose):
        # Ignore heading ids, which are generated from the heading text.
        for tokens in _attribute_tokens(
            attributes, ("class", "role", *([] if tag in _HEADING_TAGS else ["id"]))
        ):
            if matched := tokens & _BOILERPLATE_WORDS or (
                outside_content and tokens & {"header"}
            ):
                maybe_boilerplate = True
                is_boilerplate = is_boilerplate or tokens - matched <= _QUALIFIERS
    return _Element(
        tag,
        tag if is_block else parent.block,
        parent.in_main,
        parent.article,
        position if tag == "form" else parent.form,
        parent.in_prose or tag in _PROSE_TAGS,
        parent.in_furniture or is_boilerplate,
        maybe_boilerplate,
        parent.in_link or (tag == "a" and "href" in attributes.lower()),
    )


def _parse_blocks(html: str) -> list[_Block]:
    """Return the text of each non-empty block, paired with the element it ends in.

    The element's ``in_link`` is set if the block contains words and all of them are inside links.
    """
    stack, open_tags = [_Element()], Counter()
    blocks, fragments, position = [], [], 0

    def flush_line(element: _Element) -> None:
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            link_flags = {
                in_link for fragment, in_link in fragments if _LETTER.search(fragment)
            }
            blocks.append((text, element._replace(in_link=link_flags == {True})))
        fragments.clear()

    def close_tag(tag: str) -> None:
        remaining = open_tags[tag] - 1
        while open_tags[tag] > remaining >= 0:
            open_tags[stack.pop().tag] -= 1

    for match in _MARKUP.finditer(html):
        if position < match.start():
            fragments.append(
                (_decoded(html[position : match.start()]), stack[-1].in_link)
            )
        position = match.end()
        if not match["tag"]:
            continue
        tag, previous = match["tag"].lower(), stack[-1]
        if match["end"]:
            close_tag(tag)
        elif tag not in _VOID_TAGS and not (
            tag == "svg" and match["attributes"].endswith("/")
        ):
            if tag in _BLOCK_TAGS:
                close_tag("p")
            if tag in _SIBLING_CLOSED_TAGS and stack[-1].block == tag:
                close_tag(tag)
            stack.append(
                _create_child_element(stack[-1], tag, match["attributes"], position)
            )
            open_tags[tag] += 1
        if fragments and (
            tag in _BLOCK_TAGS or previous.in_furniture != stack[-1].in_furniture
        ):
            flush_line(previous)
    fragments.append((_decoded(html[position:]), stack[-1].in_link))
    flush_line(stack[-1])
    return blocks


def _total_text_length(blocks: list[_Block]) -> int:
    return sum(len(text) for text, _ in blocks)


def _find_main_article(blocks: list[_Block]) -> _Article | None:
    """Return the page's main article, as opposed to a teaser or comment, or None if it has none.

    Candidates are ranked by their enclosing elements and headings. The result is the first
    top-ranked candidate that is at least an eighth as long as the longest of that rank.
    """
    blocks_by_article: dict[_Article | None, list[_Block]] = defaultdict(list)
    for text, element in blocks:
        if not element.in_furniture and (element.block == "h1" or not element.in_link):
            blocks_by_article[element.article].append((text, element))
    page_blocks = [
        (text, element)
        for text, element in blocks_by_article.pop(None, [])
        if element.form is None
    ]
    has_headline = any(element.block == "h1" for _, element in page_blocks)
    page_prose_length = _total_text_length(
        [block for block in page_blocks if has_headline and block[1].block == "p"]
    )

    ranks = {}
    for article, article_blocks in blocks_by_article.items():
        headings = {element.block for _, element in article_blocks} & _HEADING_TAGS
        is_aside = (
            article.in_furniture
            and bool(page_blocks)
            and (has_headline or "h1" not in headings)
        )
        if not is_aside and (
            headings or _total_text_length(article_blocks) >= page_prose_length
        ):
            outside_boilerplate = not article.in_furniture
            is_top_level = not article.is_nested
            ranks[article] = (
                outside_boilerplate,
                "h1" in headings,
                is_top_level,
                "h2" in headings,
            )
    best_rank = max(ranks.values(), default=None)
    lengths = {
        candidate: _total_text_length(blocks_by_article[candidate])
        for candidate, rank in ranks.items()
        if rank == best_rank
    }
    min_length = max(lengths.values(), default=0) / 8
    return min(
        (article for article in lengths if lengths[article] >= min_length), default=None
    )


def extract_page_lines(html: str) -> list[Line]:
    """Return each block's visible text, with entities decoded and whitespace collapsed.

    Boilerplate such as menus and ads is not main content. Neither are forms, unless they wrap the
    headline. If the page has a main article or a ``main`` element, text outside those or in another
    article is not main content either. Prose in the main article is main content. Any other
    link-only block is treated as a menu, unless it is the headline. Malformed HTML is tolerated.
    """
    blocks = _parse_blocks(html)
    main_article = _find_main_article(blocks)
    has_main = main_article or any(
        element.in_main and not element.in_furniture for _, element in blocks
    )
    allowed_forms = {
        None,
        *(element.form for _, element in blocks if element.block == "h1"),
    }

    def is_main(element: _Element) -> bool | None:
        in_content = (
            element.article == main_article
            if element.article
            else element.in_main or not has_main
        )
        if element.in_furniture or element.form not in allowed_forms or not in_content:
            return False
        if element.article and element.in_prose and not element.in_doubt:
            return True
        return False if element.in_link and element.block != "h1" else None

    return [Line(text, is_main(element)) for text, element in blocks]
