"""A small tree of a web page: its blocks, and the runs of text inside them.

Inline markup is folded into the text around it, so a paragraph with links and
bold words is one text. Scripts, styles and comments leave nothing behind.
"""

from __future__ import annotations

import re
from html import unescape

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>"""
    r"""|<[!?/][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# An opening tag ends these open elements, up to the nearest element of the second set.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"})}


class Node:
    """An element with its child nodes, or a text (tag '')."""

    __slots__ = ("tag", "names", "kids", "text")

    def __init__(self, tag: str, names: str = "", text: str = ""):
        self.tag, self.names, self.text, self.kids = tag, names, text, []


def parse_page(html: str) -> Node:
    """Tree of a page; broken markup is mended by the usual end tag rules."""
    root = Node("html")
    open_nodes = [root]
    run: list[str] = []

    def end_run() -> None:
        if run:
            text = " ".join(unescape("".join(run)).split())
            run.clear()
            if text:
                open_nodes[-1].kids.append(Node("", text=text))

    def close(tags: set[str], until: set[str]) -> None:
        for depth in range(len(open_nodes) - 1, 0, -1):
            if open_nodes[depth].tag in tags:
                del open_nodes[depth:]
                return
            if open_nodes[depth].tag in until:
                return

    at = 0
    while found := TOKEN.search(html, at):
        if found.start() > at:
            run.append(html[at:found.start()])
        at = found.end()
        tag = found["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in RAW:
            if not found["close"]:
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif tag in INLINE:
            if tag == "br":
                run.append(" ")
        elif tag in VOID:
            if tag == "hr":
                end_run()
        elif found["close"]:
            end_run()
            close({tag}, {"table"} if tag in ("p", "li", "div") else set())
        elif tag != "html":
            end_run()
            close({"p"}, {"table", "td", "th", "button"})
            if tag in ENDS:
                close(*ENDS[tag])
            node = Node(tag, " ".join(a or b or c for _, a, b, c in ATTRIBUTE.findall(found["attrs"])).lower()
                        if found["attrs"] else "")
            open_nodes[-1].kids.append(node)
            open_nodes.append(node)
    if at < len(html):
        run.append(html[at:])
    end_run()
    return root
