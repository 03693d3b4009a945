"""Extraction from landed HTML and decoded ruling text.

Link lists of flat pages and all ruling-text rules are native regular
expressions. Pages whose meaning depends on element nesting (listing pages,
decision detail pages) are parsed with the standard library's ``html.parser``
inside ``mapInPandas``, one Arrow batch of pages at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Regions an HTML parser does not read as markup.
_INERT_REGIONS = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
# An href attribute of an a element, in double, single or no quotes.
# Other attributes before it are passed over whole, with any ">" in their quotes.
_VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s"'>]+)"""
_A_HREF = rf"""(?is)<a(?:\s+(?!href\s*=)[^\s=>"']+(?:\s*=\s*{_VALUE})?)*\s+href\s*=\s*({_VALUE})"""


def decode_entities(c: Column) -> Column:
    """Decode numeric character references and the named ones that occur in attribute values."""
    def decode(text: Column, ref: Column) -> Column:
        digits = F.regexp_replace(ref, "[&#;xX]", "")
        code = F.when(ref.rlike("^&#[xX]"), digits).otherwise(F.conv(digits, 10, 16))
        return F.replace(text, ref, F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32"))

    numeric = F.array_distinct(F.regexp_extract_all(c, F.lit(r"&#(?:[xX][0-9a-fA-F]{1,5}|[0-9]{1,6});"), F.lit(0)))
    out = F.aggregate(numeric, c, decode)
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"),
                    ("&nbsp;", " "), ("&amp;", "&")):
        out = F.replace(out, F.lit(ent), F.lit(ch))
    return out


def href_values(html: Column) -> Column:
    """Array of the href values of ``a`` elements, in document order.

    Comments, scripts and styles are removed first; quotes are dropped and
    entities decoded. Values are not trimmed.
    """
    visible = F.regexp_replace(html, _INERT_REGIONS, "")
    attrs = F.regexp_extract_all(visible, F.lit(_A_HREF), 1)
    unquoted = F.transform(attrs, lambda v: F.regexp_replace(v, r"""^(?s)"(.*)"$|^'(.*)'$""", "$1$2"))
    return F.transform(unquoted, decode_entities)


def contains_marker(text: Column, markers: list[str]) -> Column:
    """First of ``markers`` (lower case) found in ``lower(text)``, else NULL."""
    low = F.lower(text)
    expr = None
    for m in reversed(markers):
        expr = F.when(low.contains(m), F.lit(m)) if expr is None else F.when(low.contains(m), F.lit(m)).otherwise(expr)
    return expr


# ---------------------------------------------------------------- HTML parsing inside tasks

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
         "track", "wbr"}


class _Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def text(self):
        """Text nodes below this element, each stripped, joined with no separator."""
        parts = []
        stack = [self]
        out = []
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        for t in out:
            s = t.strip()
            if s:
                parts.append(s)
        return "".join(parts)


def parse_html(html: str) -> _Element:
    """Build an element tree with the standard library's parser.

    An end tag closes the nearest open element of that name (and everything
    opened inside it); an end tag with no open element is ignored. Comments are
    dropped; script and style bodies stay text. Entities are decoded.
    """
    from html.parser import HTMLParser

    root = _Element("#root", {}, None)

    class _Builder(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.cur = root

        def handle_starttag(self, tag, attrs):
            el = _Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
            self.cur.children.append(el)
            if tag not in _VOID:
                self.cur = el

        def handle_startendtag(self, tag, attrs):
            el = _Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
            self.cur.children.append(el)

        def handle_endtag(self, tag):
            node = self.cur
            while node is not None and node.tag != tag:
                node = node.parent
            if node is not None and node.parent is not None:
                self.cur = node.parent

        def handle_data(self, data):
            self.cur.children.append(data)

    b = _Builder()
    b.feed(html or "")
    b.close()
    return root


def release(root: _Element) -> None:
    """Take a tree apart that is no longer needed: its elements refer to each other, so its memory would stay for long."""
    for el in list(iter_elements(root)):
        el.parent = None
        el.children = []
    root.children = []


def iter_elements(root: _Element):
    """Elements in document order."""
    stack = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _Element):
            if node.tag != "#root":
                yield node
            stack.extend(reversed(node.children))


def _ancestors(el: _Element):
    p = el.parent
    while p is not None:
        yield p
        p = p.parent


def _matches_chain(el: _Element, chain) -> bool:
    """Whether ``el``'s ancestors match ``chain`` (outermost first) as a descendant selector."""
    need = list(chain)
    for anc in _ancestors(el):
        if not need:
            break
        if need[-1](anc):
            need.pop()
    return not need


def selector_links(html: str, chain) -> list[str]:
    """href of every ``a`` whose ancestors match ``chain``, in document order."""
    out = []
    for el in iter_elements(parse_html(html)):
        if el.tag == "a" and "href" in el.attrs and _matches_chain(el, chain):
            out.append(el.attrs["href"])
    return out


def labelled_rows(root: _Element, label_class: str = "text-right"):
    """(label, value) of every table row: the first cell of ``label_class`` and its next cell."""
    pairs = []
    for el in iter_elements(root):
        if el.tag != "tr":
            continue
        cells = [c for c in el.children if isinstance(c, _Element) and c.tag == "td"]
        for i, c in enumerate(cells):
            if label_class in c.classes():
                value = cells[i + 1].text() if i + 1 < len(cells) else None
                pairs.append((c.text(), value))
                break
    return pairs


def first_link(root: _Element, *needles: str):
    """First href (document order) containing every needle, ignoring case; None if none."""
    for el in iter_elements(root):
        if el.tag == "a" and "href" in el.attrs:
            h = el.attrs["href"]
            low = h.lower()
            if all(n in low for n in needles):
                return h
    return None


def has_element(root: _Element, tag: str, element_id: str) -> bool:
    return any(el.tag == tag and el.attrs.get("id") == element_id for el in iter_elements(root))


# ---------------------------------------------------------------- document decoding

def decode_documents(docs: DataFrame, decoder) -> DataFrame:
    """Decode document bytes into pages: ``path, page`` (from 1) ``, text``.

    ``decoder`` maps a file's bytes to its page texts and runs inside tasks
    (``mapInPandas``), one Arrow batch of files at a time. A file whose decoding
    raises, or yields no page, gives one row with NULL text, which the ruling
    assembly treats as a failed file and the reject report lists.
    """
    def run(batches):
        import pandas as pd

        for pdf in batches:
            paths, pages, texts = [], [], []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    decoded = list(decoder(bytes(content)))
                except Exception:  # a broken file becomes a reject, not a failed job
                    decoded = []
                if not decoded:
                    decoded = [None]
                for i, text in enumerate(decoded, start=1):
                    paths.append(path)
                    pages.append(i)
                    texts.append(text)
            yield pd.DataFrame({"path": paths, "page": pd.Series(pages, dtype="int32"), "text": texts})

    return docs.select("path", "content").mapInPandas(run, "path string, page int, text string")
