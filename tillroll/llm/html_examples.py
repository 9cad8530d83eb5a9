"""Labelled web pages to learn from: many layouts, with the article's blocks known.

Pages are put together at random from the parts that real sites have, with
semantic elements or plain ``div`` elements, with or without telling class
names. The words mean nothing; only their number, punctuation and links matter.
"""

from __future__ import annotations

import random

_CHROME = {
    "menu": (["nav", "div", "ul"], "menu nav navigation navbar breadcrumb breadcrumbs topnav tabs toolbar"),
    "header": (["header", "div"], "header masthead logo branding topbar site"),
    "footer": (["footer", "div"], "footer copyright bottom legal colophon site"),
    "side": (["aside", "div", "section"], "sidebar side widget related recommended popular trending more rail"),
    "notice": (["div", "section", "aside", "dialog"], "cookie notice banner consent alert popup modal gdpr overlay"),
    "advert": (["div", "aside", "section", "ins"], "ad ads advert advertisement sponsored promo promotion sponsor"),
    "form": (["form", "div"], "newsletter subscribe signup login search form contact subscription"),
    "comments": (["section", "div", "ol"], "comments comment replies discussion responses thread disqus reply"),
    "share": (["div", "ul"], "share social tags meta sharing buttons tools"),
}
_ARTICLE = "article content post entry story body text main page"


class _Maker:
    def __init__(self, rng: random.Random) -> None:
        self.rng = rng
        self.n = 0
        self.kept: set[str] = set()

    def words(self, low: int, high: int, full_stop: bool) -> str:
        """Random words with a mark of their own, by which the block is known again."""
        rng = self.rng
        self.n += 1
        letters = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
        text = f"q{self.n}x " + " ".join(w + ("." if full_stop and rng.random() < 0.08 else "") for w in letters)
        return text.capitalize() + ("." if full_stop else "")

    def attributes(self, names: str) -> str:
        rng = self.rng
        if rng.random() < 0.15:
            return ""
        chosen = rng.sample(names.split(), rng.randint(1, 2))
        return f' {rng.choice(["class", "class", "id"])}="{rng.choice(["-", " ", "_"]).join(chosen)}"'

    def chrome(self, kind: str) -> str:
        rng = self.rng
        tags, names = _CHROME[kind]
        tag = rng.choice(tags)
        given = self.attributes(names) if tag in ("div", "section", "ul", "ol") or rng.random() < 0.6 else ""
        if not given and tag in ("div", "section", "ul", "ol"):
            given = f' class="{rng.choice(names.split())}"'
        if kind in ("menu", "share", "side", "header", "footer") and rng.random() < 0.6:
            links = [f'<a href="#">{self.words(1, 6, False)}</a>' for _ in range(rng.randint(2, 7))]
            inner = "".join(f"<li>{x}</li>" for x in links)
            inner = inner if tag in ("ul", "ol") else f"<ul>{inner}</ul>"
        elif kind == "comments":
            one = lambda: f"<{box}{self.attributes('comment reply body')}><p>{self.words(3, 60, True)}</p></{box}>"
            box = "li" if tag == "ol" else rng.choice(["div", "article"])
            inner = "".join(one() for _ in range(rng.randint(1, 5)))
            inner = (f"<h3>{self.words(1, 2, False)}</h3>" if tag != "ol" else "") + inner
        elif kind == "form":
            inner = f"<label>{self.words(1, 6, False)}</label><input><p>{self.words(3, 14, True)}</p>"
        else:
            inner = self.words(2, 30, rng.random() < 0.7)
            inner = f"<p>{inner}</p>" if rng.random() < 0.5 else inner
        return f"<{tag}{given}>{inner}</{tag}>"

    def keep(self, text: str) -> str:
        self.kept.add(text.split()[0].lower())
        return text

    def article(self) -> str:
        rng = self.rng
        # Some sites write paragraphs as plain div elements, all of them or here and there.
        other = rng.choice([0, 0, 0, 0.2, 1])
        plain = lambda: "div" if rng.random() < other else "p"
        parts = [f"<h1>{self.keep(self.words(2, 12, rng.random() < 0.3))}</h1>"] if rng.random() < 0.9 else []
        for _ in range(rng.randint(1, 14)):
            roll = rng.random()
            if roll < 0.72:
                tag = plain()
                parts.append(f"<{tag}>{self.keep(self.words(1, rng.choice([4, 30, 120]), rng.random() < 0.9))}</{tag}>")
            elif roll < 0.8:
                parts.append(f"<h2>{self.keep(self.words(1, 8, False))}</h2>")
            elif roll < 0.86:
                items = "".join(f"<li>{self.keep(self.words(1, 15, False))}</li>" for _ in range(rng.randint(2, 5)))
                parts.append(f"<ul>{items}</ul>")
            elif roll < 0.89:
                parts.append(f"<blockquote>{self.keep(self.words(5, 40, True))}</blockquote>")
            elif roll < 0.91:
                cells = "".join(f"<td>{self.keep(self.words(1, 3, False))}</td>" for _ in range(3))
                parts.append(f"<table><tr>{cells}</tr></table>")
            elif roll < 0.95:
                parts.append(f'<p><a href="#">{self.keep(self.words(1, 6, False))}</a> {self.words(2, 20, True)}</p>')
            else:
                parts.append(self.chrome(rng.choice(["advert", "share", "form", "side", "notice"])))
        if rng.random() < 0.2:  # a page whose article has no element of its own, or one that says nothing
            box = rng.choice(["", "div", "section"])
            return f"<{box}>{''.join(parts)}</{box}>" if box else "".join(parts)
        tag = rng.choice(["article", "main", "div", "div", "section"])
        names = self.attributes(_ARTICLE) or (f' class="{rng.choice(_ARTICLE.split())}"' if tag == "div" else "")
        return f"<{tag}{names}>{''.join(parts)}</{tag}>"


def labelled_page(seed: int) -> tuple[str, set[str]]:
    """A page and the first words of its article's blocks."""
    make = _Maker(random.Random(seed))
    rng = make.rng
    some = lambda kinds, n: [make.chrome(k) for k in rng.sample(kinds, rng.randint(0, n))]
    before = some(["menu", "header", "notice", "advert", "side", "form"], 4)
    body = [make.article(), *(some(["comments"], 1))]
    after = some(["side", "advert", "form", "footer", "share", "notice", "menu"], 5)
    rng.shuffle(before)
    middle = "".join(body)
    if rng.random() < 0.1:
        middle = f"<div>{middle}</div>"
    elif rng.random() < 0.5:
        middle = f'<div class="{rng.choice(["wrapper", "container", "row", "layout", "page"])}">{middle}</div>'
    page = "".join(before) + middle + "".join(after)
    return f"<html><head><title>t</title></head><body>{page}</body></html>", make.kept
