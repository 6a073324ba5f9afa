"""Assign each HTML element to a page zone based on the markup.

Zones are features for the ``main_text`` weights. Sites often mislabel their elements, so each
element's declared role is checked against the rest of the page.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass
from operator import attrgetter

# Zones: inside or outside the page's article element, or UNMARKED if the page has none. Boilerplate
# (menus, adverts, etc.) is FURNITURE outside the article and INSET when nested within it.
ARTICLE = "article"
OUTSIDE = "outside"
UNMARKED = "unmarked"
FURNITURE, INSET = "furniture", "inset"
BOILERPLATE_ZONES = (FURNITURE, INSET)

# Element roles. _SUSPECT looks like boilerplate but may be a container for the whole page. _FRAME
# is a container that holds content regardless of its position, such as the main element.
_PLAIN, _HIDDEN, _ASIDE, _SUSPECT, _HEADER, _FRAME = range(6)
_BOILERPLATE_ROLES = (_HIDDEN, _ASIDE, _SUSPECT)

# Below this word count, a headline and its surrounding text count as a banner, not an article.
_MIN_ARTICLE_WORDS = 25

_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select label noscript template iframe svg object audio "
    "video canvas".split()
)
# Keywords in class, id and role attributes that commonly mark boilerplate, headers and articles.
_BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu menubar toolbar breadcrumb breadcrumbs pagination pager footer "
    "contentinfo sidebar aside complementary widget related recommended ad ads advert adverts "
    "advertising advertisement banner sponsor sponsored cookie cookies consent gdpr notice alert "
    "dialog popup modal newsletter subscribe signup promo login search share sharing social "
    "comment comments reply replies".split()
)
_HEADER_NAMES = frozenset(("header", "masthead", "topbar"))
_ARTICLE_NAMES = frozenset(("article", "entry", "post", "story"))

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
# Modifier classes such as "has-comments" describe an element's contents or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)[-_A-Z]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its word count and first headline, both excluding nested boilerplate.

    ``headline`` is an index into the page's element list, or 0 if there is no headline.
    """

    name: str = ""
    parent: "Element | None" = None
    role: int = _PLAIN
    claims_article: bool = False
    words: int = 0
    headline: int = 0
    zone: str = UNMARKED

    def child(self, tag: str, attributes: str) -> "Element":
        """Create a child element from a start tag's name and raw attribute string."""
        attrs = {
            key.lower(): value for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if (
            self.role == _HIDDEN
            or "hidden" in attrs
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        ):
            return Element(tag, self, _HIDDEN)
        if tag == "main" or attrs.get("role", "").strip("\"'").lower() == "main":
            return Element(tag, self, _FRAME, claims_article=True)
        names = _names(attrs) if attrs else set()
        declares_article = (
            tag == "article" or "articlebody" in attrs.get("itemprop", "").lower()
        )
        return Element(tag, self, _classify_role(tag, names), declares_article)


def _names(attributes: dict[str, str]) -> set[str]:
    labels = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    return {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", labels))
    }


def _classify_role(tag: str, names: set[str]) -> int:
    if tag in ("html", "body"):
        return _PLAIN
    if tag in _BOILERPLATE_TAGS:
        return _ASIDE
    if tag == "form" or names & _BOILERPLATE_NAMES:
        return _SUSPECT
    is_header = tag == "header" or names & _HEADER_NAMES
    return _HEADER if is_header and not names & _ARTICLE_NAMES else _PLAIN


def assign_zones(elements: list[Element]) -> None:
    """Set each element's ``zone`` in place. The list must be in document order, root first."""
    own_words = [element.words for element in elements]
    _aggregate_to_ancestors(elements)
    _propagate_zones(elements, articles=())
    content_words = sum(
        words for words, e in zip(own_words, elements) if e.zone == UNMARKED
    )
    if content_words < _MIN_ARTICLE_WORDS and (
        container := _find_misclassified_container(elements)
    ):
        container.role = _FRAME
        _propagate_zones(elements, articles=())
    if articles := _find_articles(elements):
        _propagate_zones(elements, articles)


def _aggregate_to_ancestors(elements: list[Element]) -> None:
    """Roll up word counts and headlines to ancestors, stopping at boilerplate elements."""
    for index in range(len(elements) - 1, 0, -1):
        element = elements[index]
        if element.name == "h1":
            element.headline = index
        if element.role not in _BOILERPLATE_ROLES:
            element.parent.words += element.words
            element.parent.headline = element.headline or element.parent.headline


def _find_misclassified_container(elements: list[Element]) -> Element | None:
    """Return the longest suspected boilerplate element that contains an article, if any.

    Applies only to pages that have no headline outside boilerplate.
    """
    if any(e.name == "h1" and e.zone == UNMARKED for e in elements):
        return None
    candidates = (
        e
        for e in elements
        if e.role == _SUSPECT and e.headline and e.words >= _MIN_ARTICLE_WORDS
    )
    return max(candidates, key=attrgetter("words"), default=None)


def _find_articles(elements: list[Element]) -> set[Element]:
    """Return the innermost article candidate that contains the longest candidate's headline.

    Only candidates with both a headline and body text qualify. If none do, return all candidates.
    """
    candidates = [
        e for e in elements if e.claims_article and e.words and e.zone == UNMARKED
    ]
    with_headline = [
        e for e in candidates if e.headline and e.words > elements[e.headline].words
    ]
    if not with_headline:
        return set(candidates)
    headline = max(with_headline, key=attrgetter("words")).headline
    return {next(e for e in reversed(with_headline) if e.headline == headline)}


def _propagate_zones(elements: list[Element], articles: Collection[Element]) -> None:
    """Assign each element its parent's zone, unless its own role overrides it.

    A nested article is treated as a reply once the outer article's body text has started.
    """
    default_zone = elements[0].zone = OUTSIDE if articles else UNMARKED
    allows_replies = all(article.name == "article" for article in articles)
    body_started = False
    for element in elements[1:]:
        zone = element.parent.zone
        is_reply = allows_replies and body_started and element.name == "article"
        if zone == ARTICLE:
            zone = INSET if is_reply or element.role in _BOILERPLATE_ROLES else ARTICLE
        elif zone == INSET:
            zone = ARTICLE if element.role == _FRAME else INSET
        elif element in articles:
            zone = ARTICLE
        elif element.role != _PLAIN:
            zone = default_zone if element.role == _FRAME else FURNITURE
        element.zone = zone
        body_started = body_started or zone == ARTICLE and element.name == "p"
