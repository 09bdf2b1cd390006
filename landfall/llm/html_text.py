"""Extracts the main text of web pages using line-based text density.

With markup removed, a page is a list of mostly empty or short lines. Line lengths are summed over a sliding window.
The main text starts where the sum reaches a threshold and ends where it drops to zero. No DOM tree is built, so
malformed markup is tolerated.

Pages are often minified to a single line, so lines are derived from tags rather than newlines: a paragraph ends a
line, and a container adds an empty one. Elements marked up as boilerplate, such as menus and ads, are removed
unless they wrap the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from landfall.llm.documents import map_texts, text_or_empty
from landfall.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tags grouped by their role in text extraction.
_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr pre blockquote caption figcaption summary address hr".split()
)
_CONTAINER_TAGS = frozenset(
    "body div section article main table ul ol dl figure details center fieldset header form".split()
)
_SEPARATOR_TAGS = frozenset("br td th".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav footer aside menu dialog select button label svg template object".split()
)
_ARTICLE_TAGS = frozenset("article main".split())
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies share sidebar social sponsor sponsored subscribe widget
    """.split())
# Modifier classes such as "has-sidebar" or "tag-social" describe a property of an element, not its role.
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())

# Headings that introduce a comment section.
_COMMENTS_HEADING = re.compile(
    r"(?:(?:\d+ |reader |user )?comments?|\d+ (?:responses?|repl(?:y|ies))|leave a (?:comment|reply))(?: \(\d+\))?:?",
    re.IGNORECASE,
)

_MAX_LINKED_PER_CHARACTER = 2
_LEAST_ARTICLE_SHARE = 0.25

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<closes>/?)(?P<name>[a-z][^\s/<>]*+)(?P<attributes>(?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^<>])*+)(?:>|\Z)"
    r"|<[!?][^<>]*+>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD_BREAK = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
# Python rejects very long integer strings. These character references are outside the Unicode range anyway.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(frozen=True)
class LineBlocks:
    """Detects main text where ``window`` lines total at least ``surge`` characters, or half the page's peak if less."""

    window: int = 3
    surge: int = 160

    def main_text(self, page: str) -> str:
        extractor = _HtmlLineExtractor(self.window)
        lines = extractor.strip(page)
        if wrapper_ids := extractor.wrappers(self.surge):
            lines = _HtmlLineExtractor(self.window, wrapper_ids).strip(page)
        lengths = [line.length for line in lines]
        sums = [
            sum(lengths[start : start + self.window]) for start in range(len(lines))
        ]
        threshold = min(self.surge, max(sums, default=0) / 2)
        paragraphs, content_containers = [], set()
        for _, segment in groupby(range(len(lines)), lambda i: sums[i] > 0):
            indices = [i for i in segment if lengths[i]]
            dense_indices = [
                i
                for i in indices
                if max(sums[max(i + 1 - self.window, 0) : i + 1]) >= threshold
            ]
            if dense_indices:
                # Include short lines before the dense region only from a heading or article line onward.
                start = next(
                    i for i in indices if i == dense_indices[0] or lines[i].may_begin
                )
                paragraphs += (
                    line.text for line in lines[start : indices[-1] + 1] if line.text
                )
                content_containers.update(
                    lines[i].box for i in dense_indices if lines[i].box
                )
            else:
                # An image or embed can drop the sum to zero mid-article, so keep paragraphs from the same container.
                paragraphs += (
                    lines[i].text for i in indices if lines[i].box in content_containers
                )
        return "\n\n".join(paragraphs)


def extract_main_text(pages: DataFrame, method: LineBlocks = LineBlocks()) -> DataFrame:
    """Extract each page's article, removing menus, headers, footers, sidebars, notices, ads, forms and comments.

    ``pages`` must have ``page_id``, ``url`` and ``html``; other columns are ignored. Returns one row per input row,
    including duplicates: ``page_id`` and ``url`` as given, even if null, and ``text``. Character references are
    decoded, whitespace within a block is collapsed, and blocks are separated by a blank line. Null, empty and
    link-only pages produce an empty string. Long pages are never truncated.
    """

    def extract(batch: pa.RecordBatch) -> dict:
        return {"text": [method.main_text(page) for page in batch["html"].to_pylist()]}

    html_col = make_valid_utf8(text_or_empty("html")).alias("html")
    normalized = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), html_col
    )
    return map_texts(
        normalized, extract, "page_id long, url string, text string", column="html"
    )


@dataclass(frozen=True)
class _Line:
    """An extracted line. ``length`` excludes link text and is zero if the link density is too high.

    For a ``p`` element, ``box`` is the id of its enclosing container, or zero if that is the page body.
    """

    text: str = ""
    length: int = 0
    in_article: bool = False
    heading: str | None = None
    box: int = 0

    @property
    def may_begin(self) -> bool:
        return self.in_article or self.heading is not None


@dataclass
class _BoilerplateCandidate:
    """A form or an element with a boilerplate keyword. ``own_length`` excludes text in nested candidates."""

    number: int
    parent: _BoilerplateCandidate | None
    has_other_use: bool
    has_title: bool = False
    own_length: int = 0


class _HtmlLineExtractor:
    """Converts a single page to lines, tracking only the open elements and their kinds."""

    def __init__(self, gap: int, wrapper_ids: Container[int] = ()):
        self._gap = gap
        self._wrappers = wrapper_ids
        self._lines: list[_Line] = []
        self._pieces: list[str] = []
        self._linked = 0
        self._open: list[tuple[str, str | None, int]] = []
        self._started = 0
        self._suspects: list[_BoilerplateCandidate] = []
        self._suspect: _BoilerplateCandidate | None = None
        self._has_article = False
        self._names: Counter[str] = Counter()
        self._inside: Counter[str | None] = Counter()

    def strip(self, page: str) -> list[_Line]:
        after_break = False
        for text, tag in _tokenize_html(page):
            self._add_text(text)
            name = (tag and tag["name"] or "").lower()
            if name in _PARAGRAPH_TAGS or (
                name == "br" and after_break and not text.strip()
            ):
                self._end_line()
            elif name in _CONTAINER_TAGS:
                self._end_line(empty_lines=1)
            elif name in _SEPARATOR_TAGS:
                self._add_text(" ")
            after_break = name == "br"
            if name and tag["closes"]:
                self._close(name)
                if name in _SUBHEADING_TAGS:
                    self._skip_announced_comments()
            elif (
                name
                and name not in _VOID_TAGS
                and not tag["attributes"].endswith(("'/", '"/', " /"))
            ):
                self._start(name, tag["attributes"])
        self._end_line()
        return _restrict_to_article(self._lines)

    def wrappers(self, min_length: int) -> set[int]:
        """Return the ids of boilerplate candidates that wrap the article, if no article was found outside them.

        Some sites wrap the article in a form or a container named after the sidebar. A wrapper has the title and more
        text than the rest of the page. Without a title, it must hold the page's only text and either be unlabeled or
        have a non-boilerplate label.
        """
        if any(
            line.length and (line.in_article or line.heading == "h1")
            for line in self._lines
        ):
            return set()
        outside_length = sum(line.length for line in self._lines)
        matches = [
            element
            for element in self._suspects
            if element.has_title and element.own_length > outside_length
        ]
        if not (matches or outside_length or self._has_article):
            matches = [
                element
                for element in self._suspects
                if element.has_other_use and element.own_length >= min_length
            ]
        wrapper = max(matches, key=lambda element: element.own_length, default=None)
        wrapper_ids = set()
        while wrapper:
            wrapper_ids.add(wrapper.number)
            wrapper = wrapper.parent
        return wrapper_ids

    def _add_text(self, text: str) -> None:
        if not text or self._inside["furniture"]:
            return
        if not self._suspect:
            self._pieces.append(
                html.unescape(_OVERLONG_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            if self._inside["link"]:
                self._linked += len("".join(self._pieces[-1].split()))
        elif not (self._inside["link"] or self._names["h1"]):
            self._suspect.own_length += len("".join(text.split()))

    def _skip_announced_comments(self) -> None:
        """Outside an article, treat a heading like "3 comments" and the rest of its parent element as boilerplate."""
        if (
            self._lines
            and not self._names["article"]
            and _COMMENTS_HEADING.fullmatch(self._lines[-1].text)
        ):
            self._lines[-1] = _Line()
            self._start("aside", "")

    def _end_line(self, empty_lines: int = 0) -> None:
        if self._inside["furniture"] or self._suspect:
            return
        if words := "".join(self._pieces).split():
            non_link_length = sum(map(len, words)) - self._linked
            length = (
                non_link_length
                if _MAX_LINKED_PER_CHARACTER * non_link_length >= self._linked
                else 0
            )
            heading = next(
                (name for name in ("h1", "h2", "h3") if self._names[name]), None
            )
            container_id = self._open[-1][2] if self._names["p"] else 0
            self._lines.append(
                _Line(
                    " ".join(words),
                    length,
                    self._inside["article"] > 0,
                    heading,
                    container_id,
                )
            )
        self._pieces, self._linked = [], 0
        if not self._inside["article"]:
            self._lines += [_Line()] * empty_lines

    def _start(self, name: str, raw_attrs: str) -> None:
        if name in ("a", "p") or (
            name in ("li", "dt", "dd", "tr", "td")
            and self._open
            and self._open[-1][0] == name
        ):
            self._close(name)
        self._started += 1
        attrs = {
            key.lower(): "".join(values)
            for key, *values in _ATTRIBUTE.findall(raw_attrs)
        }
        labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
        kind = self._kind(name, attrs, labels)
        if kind == "suspect":
            may_be_content = not labels or any(
                _BOILERPLATE_KEYWORDS.isdisjoint(_extract_attribute_keywords(label))
                for label in labels
            )
            self._suspect = _BoilerplateCandidate(
                self._started, self._suspect, may_be_content
            )
            self._suspects.append(self._suspect)
        elif self._suspect:
            self._suspect.has_title |= name in ("h1", "main")
        elif kind == "article":
            self._end_line(self._gap)
            self._has_article |= name == "article" and not self._inside["furniture"]
        container_id = self._open[-1][2] if self._open else 0
        self._open.append(
            (
                name,
                kind,
                (
                    self._started
                    if name in _CONTAINER_TAGS and name != "body"
                    else container_id
                ),
            )
        )
        self._names[name] += 1
        self._inside[kind] += 1

    def _close(self, name: str) -> None:
        """Close the innermost element with this tag name, along with any unclosed descendants."""
        while self._names[name]:
            closed_name, kind, _ = self._open.pop()
            self._names[closed_name] -= 1
            self._inside[kind] -= 1
            if kind == "suspect":
                self._suspect = self._suspect.parent
            if closed_name == name:
                break

    def _kind(self, name: str, attrs: dict[str, str], labels: list[str]) -> str | None:
        keywords = {
            word for label in labels for word in _extract_attribute_keywords(label)
        }
        if (
            name in _BOILERPLATE_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
        ):
            return "furniture"
        is_candidate = name == "form" or (
            keywords & _BOILERPLATE_KEYWORDS and name not in ("html", "body", "main")
        )
        if is_candidate and self._started not in self._wrappers:
            return "suspect"
        if (name == "header" or "header" in keywords) and not self._inside["article"]:
            return "furniture"
        if name in _ARTICLE_TAGS or attrs.get("role") in _ARTICLE_TAGS:
            return "article"
        return (
            "link"
            if name == "a" and "href" in attrs and not self._names["h1"]
            else None
        )


def _extract_attribute_keywords(label: str) -> list[str]:
    """Split a class, id or role into lowercase keywords. Modifier labels return an empty list."""
    words = [word.lower() for word in _WORD_BREAK.split(label)]
    return [] if words[0] in _MODIFIER_KEYWORDS else words


def _restrict_to_article(lines: list[_Line]) -> list[_Line]:
    """Blank out lines outside article elements, unless those elements are only teasers next to the main text."""
    article_lines = [line for line in lines if line.in_article and line.length]
    article_ratio = sum(line.length for line in article_lines) / max(
        sum(line.length for line in lines), 1
    )
    if article_ratio < _LEAST_ARTICLE_SHARE and not any(
        line.heading == "h1" for line in article_lines
    ):
        return lines
    return [line if line.in_article else _Line() for line in lines]


def _tokenize_html(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield (preceding text, markup match) pairs, followed by (trailing text, None)."""
    offset = 0
    for markup in _MARKUP.finditer(page):
        yield page[offset : markup.start()], markup
        offset = markup.end()
    yield page[offset:], None
