"""HTML to plain text.

Store descriptions are HTML fragments.  Their text is the concatenation of
the text nodes in document order, with a newline at each ``br`` and after
each ``p`` element.  Entities are decoded, comments dropped, and the text of
``script`` and ``style`` kept; a ``p`` left open is closed by the next ``p``,
by a block element or by the end of the document, as an HTML5 parser would.

Text without markup, or with nothing but line breaks, paragraphs, plain inline tags and the common
entities, takes a native path.  Only other rows are sent, in Arrow batches, to the small
Python helper below, so that its workers hold few texts at a time.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Start tags that implicitly close an open <p> element in HTML5.
P_CLOSERS = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split()
)

# Markup that needs no parser.
_BREAK = "<br ?/?>"
_INLINE = "</?(?:b|i|u|em|strong|small|big|span|font)>"
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": "\u00a0", "&amp;": "&"}  # the last one last

_LEADING_SPACE = " \t\n\r\f"

# Ship this module's code with the UDF, so Python workers need no install of
# the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _TextCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.p_open = False
        self.started = False

    def _close_p(self) -> None:
        if self.p_open:
            self.parts.append("\n")
            self.p_open = False

    def handle_starttag(self, tag, attrs):
        self.started = True
        if tag == "br":
            self.parts.append("\n")
        elif tag in P_CLOSERS:
            self._close_p()
            if tag == "p":
                self.p_open = True

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "p":
            # Closing an open paragraph ends a line; so does a stray </p>,
            # which an HTML5 parser turns into an empty paragraph.
            self.parts.append("\n")
            self.p_open = False
        elif tag == "br":
            self.parts.append("\n")
        elif tag in ("body", "html"):
            self._close_p()

    def handle_data(self, data):
        if not self.started:
            data = data.lstrip(_LEADING_SPACE)
            if not data:
                return
            self.started = True
        self.parts.append(data)

    def text(self) -> str:
        self.close()
        self._close_p()
        return "".join(self.parts)


def text_from_html(html: str | None) -> str | None:
    """Plain text of one HTML fragment (the per-row helper)."""
    if html is None:
        return None
    collector = _TextCollector()
    collector.feed(html)
    return collector.text()


@F.pandas_udf(StringType())
def _html_text_udf(html: pd.Series) -> pd.Series:
    return html.map(text_from_html, na_action="ignore")


def html_to_text(html: Column) -> Column:
    """Column expression: plain text of an HTML column.

    Text with simple markup at most is handled natively; the rest goes
    through the Arrow-batched helper.
    """
    unusual = F.regexp_replace(html, "|".join([_BREAK, "</?p>", _INLINE, *_ENTITIES]), "")
    # White space before the first text or start tag does not count.
    plain = F.regexp_replace(html, rf"^(?:[ \t\n\r\f]|{_INLINE.replace('?', '', 1)})++", "")
    needs_parser = unusual.contains("<") | unusual.contains("&") | plain.startswith("</p>")
    plain = F.regexp_replace(F.regexp_replace(plain, _BREAK, "\n"), _INLINE, "")
    # A paragraph left open ends where the next one starts, or with the text.
    plain = F.regexp_replace(plain, r"<p>([^<]*+)(?=<p>|\z)", "$1\n")
    plain = F.replace(F.replace(plain, F.lit("</p>"), F.lit("\n")), F.lit("<p>"), F.lit(""))
    for entity, character in _ENTITIES.items():
        plain = F.replace(plain, F.lit(entity), F.lit(character))
    return F.when(needs_parser, _html_text_udf(F.when(needs_parser, html))).otherwise(plain)
