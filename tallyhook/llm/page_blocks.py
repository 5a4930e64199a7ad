"""Web pages as sequences of text blocks, and made-up pages to learn from.

A block is a run of text between block-level tags; inline tags don't end it.  Its
features are hashed: names, classes and ids of the elements around it, its words,
its length and how much of it is link text.
"""

from __future__ import annotations

import re
from html import unescape
from zlib import crc32

import numpy as np

PATH, WORDS, EXTRA = 128, 48, 6
SIZE = PATH + WORDS + EXTRA
#: Elements whose content is never text of the page.
HIDDEN = "script style title template noscript svg textarea select iframe object canvas video audio"
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: An open element of the key ends when one of its values starts.
ENDS = {"p": frozenset("p div ul ol li table section article aside header footer nav form h1 h2 h3 h4 h5 h6 pre blockquote".split()),
        "li": frozenset(["li"]), "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
        "option": frozenset(["option"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"])}
# Every part takes all it can and gives nothing back, and a tag without an end stops at the next tag or
# with the page, so that broken pages take no longer than others.
_ATTRIBUTES = r"(?:[^<>\"']|\"[^\"]*+\"|'[^']*+'|[\"'])*+"
_HIDDEN = r"(?:" + HIDDEN.replace(" ", "|") + r")(?=[\s/>])"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<{_HIDDEN}{_ATTRIBUTES}(?<=/)>|<((?>{_HIDDEN})){_ATTRIBUTES}>.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+(?:>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s<>/]*+)({_ATTRIBUTES})(?:>|(?=<)|\Z)|([^<]++|<)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def page_blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """A page's blocks in order: the elements around, the text and how many characters of it are links."""
    blocks, path, text, linked, links = [], [], [], 0, 0

    def end() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            blocks.append((tuple(path), joined, linked))
        text.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        _, closing, tag, attributes, words = token.groups()
        if words is not None:
            text.append(words)
            linked += len(words) * (links > 0)
        elif tag is not None:
            tag = tag.lower()
            if tag in INLINE:
                if tag == "a":
                    links = 0 if closing else 1
                elif tag == "br":
                    text.append(" ")
                continue
            end()
            if closing:
                at = next((i for i in range(len(path) - 1, -1, -1) if path[i].split(" ", 1)[0] == tag), None)
                if at is not None:
                    del path[at:]
            elif tag not in VOID:
                if path and tag in ENDS.get(path[-1].split(" ", 1)[0], ()):
                    path.pop()
                names = " ".join(x for found in _NAMES.findall(attributes) for x in found if x) if attributes else ""
                path.append(f"{tag} {names}" if names else tag)
    end()
    return blocks


class Features:
    """Block features, with what was hashed once kept."""

    def __init__(self):
        self._paths: dict[tuple[str, ...], np.ndarray] = {}
        self._words: dict[str, int] = {}

    def _path(self, path: tuple[str, ...]) -> np.ndarray:
        if len(self._paths) > 50_000:
            self._paths.clear()
        out = self._paths[path] = np.zeros(PATH, np.float32)
        for depth, element in enumerate(reversed(path)):
            tag, _, names = element.partition(" ")
            out[crc32(f"{tag} {min(depth, 1)}".encode()) % (PATH // 2)] = 1
            for name in re.findall(r"[a-z]+", names.lower()):
                out[PATH // 2 + crc32(name.encode()) % (PATH // 2)] = 1
        return out

    def of(self, blocks: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
        out = np.zeros((len(blocks), SIZE), np.float32)
        for row, (path, text, linked) in zip(out, blocks):
            known = self._paths.get(path)
            row[:PATH] = self._path(path) if known is None else known
            words = text.split(" ")
            if len(self._words) > 300_000:
                self._words.clear()
            for word in set(words).difference(self._words):
                self._words[word] = crc32(word.lower().encode()) % WORDS
            row[PATH:PATH + WORDS] = np.bincount(list(map(self._words.__getitem__, words)), minlength=WORDS) / len(words)
            row[PATH + WORDS:] = (1, min(1, linked / len(text)), np.log1p(len(text)) / 8, len(words) < 4, len(words) > 20, text[-1] in ".!?")
        return out


#: Names that site builders give to the parts of a page.
MAIN = "content article-body post entry story main-content text page-content body-copy".split()
ASIDE = {
    "nav": "menu nav navbar navigation breadcrumb topnav links", "header": "header masthead site-header banner top",
    "footer": "footer site-footer bottom copyright legal", "aside": "sidebar side widget related recommended trending",
    "div": "ad ads advert advertisement sponsored promo cookie notice consent alert newsletter subscribe share social login popup",
    "form": "search signup contact form", "section": "comments comment replies discussion respond comment-list",
}


def made_up_page(random: np.random.Generator) -> tuple[str, list[bool]]:
    """An invented page for training, and for each of its blocks whether it is main text."""
    pick = lambda options: options[random.integers(len(options))]
    syllables = "an the er in on re st ou le de que ion und ich der la os ar mi to".split()
    word = lambda: "".join(pick(syllables) for _ in range(random.integers(1, 4)))
    between = lambda: pick([" "] * 12 + [" | ", "!! ", "### "])  # pages hold junk too
    prose = lambda most: between().join(word() for _ in range(random.integers(1, most))).capitalize() + pick([".", ".", ""])
    labels: list[bool] = []

    def block(tag: str, most: int, main: bool) -> str:
        labels.append(main)
        text = prose(most)
        return f"<{tag}>{pick([text, text, text, f'<b>{text}</b>', f'{text} <a href=#>{word()}</a>'])}</{tag}>"

    def other(tag: str) -> str:
        names = f' class="{pick(ASIDE[tag].split())}"' if tag in ("div", "section") or random.random() < 0.5 else ""
        if random.random() < 0.2 and tag not in ("div", "section"):
            tag, names = "div", f' id="{pick(ASIDE[tag].split())}"'
        if random.random() < 0.5 and tag in ("nav", "aside", "footer", "header"):
            labels.extend([False] * (n := int(random.integers(1, 8))))
            return f"<{tag}{names}><ul>" + "".join(f"<li><a href=#>{word()}</a></li>" for _ in range(n)) + f"</ul></{tag}>"
        if random.random() < 0.3:  # a menu without a list
            labels.append(False)
            return f"<{tag}{names}>" + " ".join(f"<a href=#>{word()}</a>" for _ in range(random.integers(1, 7))) + f"</{tag}>"
        if random.random() < 0.4:
            labels.append(False)
            return f"<{tag}{names}>{prose(25)}</{tag}>"
        return f"<{tag}{names}>" + "".join(block(pick(["p", "p", "h3", "div", "li"]), 40, False) for _ in range(random.integers(1, 5))) + f"</{tag}>"

    short = random.random() < 0.25  # a single link or line above a few lines of text
    if short:
        labels.append(False)
        line = pick([f"<a href=/>{word().capitalize()}</a>"] * 3 + [word().capitalize()])
        before = pick([f"<nav>{line}</nav>", f"<header>{line}</header>", f'<div class="{pick(ASIDE["nav"].split())}">{line}</div>'])
    else:
        before = "".join(other(pick(["nav", "header", "div", "div", "form", "aside"])) for _ in range(random.integers(0, 5)))
    tag, names = pick([("article", ""), ("article", ""), ("main", ""), ("div", f' class="{pick(MAIN)}"'), ("section", f' id="{pick(MAIN)}"')])
    body = [block(pick(["h1", "h1", "h2"]), 14, True)] if random.random() < 0.9 else []
    for _ in range(random.integers(0, 4 if short else 14)):
        if random.random() < 0.06:
            body.append(other(pick(["div", "aside", "form"])))
        body.append(block(pick(["p"] * 9 + ["h2", "h3", "li", "blockquote", "pre", "td", "figcaption", "dd"]), pick([4, 30, 120]), True))
    after = "".join(other(pick(["section", "aside", "footer", "footer", "div", "nav"])) for _ in range(random.integers(0, 5)))
    inner = f"{before}<{tag}{names}>{''.join(body)}</{tag}>{after}"
    if random.random() < 0.25:  # a page without the outer elements
        return inner, labels
    return f"<html><body>{inner if random.random() < 0.7 else f'<div class=wrapper>{inner}</div>'}</body></html>", labels
