"""Made-up web pages whose main text is known, to train and test the extraction of main text.

Pages differ in language-like wording, in markup (semantic elements or bare ``div`` with
class names, closed and unclosed tags) and in what surrounds the article.
"""

from __future__ import annotations

import html
import random

#: Usual words in class names and ids of a page's parts.
CONTENT = "article content post entry story text body main blog news single hentry page detail".split()
WRAPPER = "container wrapper site page layout inner outer grid row col wrap app root".split()
MENU = "nav menu navigation navbar breadcrumb topbar toolbar pagination pager tabs skip".split()
HEADER = "header masthead branding logo top hero".split()
FOOTER = "footer colophon copyright bottom legal imprint".split()
SIDEBAR = "sidebar aside widget related recommended popular trending more tags secondary rail".split()
NOTICE = "cookie consent notice gdpr alert banner popup modal privacy overlay message disclaimer".split()
ADVERT = "ad ads advert advertisement sponsored promo sponsor adsense teaser affiliate".split()
FORM = "form newsletter subscribe signup search login contact share social follow".split()
COMMENTS = "comment comments respond discussion replies reply disqus feedback thread".split()


class _Writer:
    def __init__(self, draw: random.Random):
        self.draw, self.text = draw, []
        self.syllables = ["".join(draw.choices("aeioubcdfglmnprstvéüñяжо漢字", k=draw.randint(1, 3))) for _ in range(40)]
        self.closes = draw.random() < 0.7

    def words(self, n: int) -> str:
        return " ".join("".join(self.draw.choices(self.syllables, k=self.draw.randint(1, 4))) for _ in range(n))

    def sentences(self, most: int) -> str:
        ends = self.draw.choice([".", ".", ".", "!", "?", "", " &&&"])
        return " ".join(self.words(self.draw.randint(1, 18)).capitalize() + ends for _ in range(self.draw.randint(1, most)))

    def named(self, names: list[str]) -> str:
        name = self.draw.choice(names)
        name = self.draw.choice([name, f"{name}-{self.draw.choice(WRAPPER)}", f"{self.draw.choice(WRAPPER)}-{name}", f"{self.draw.choice(WRAPPER)} {name}"])
        return f'{self.draw.choice(["class", "class", "id"])}="{name}"'

    def links(self, n: int) -> str:
        each = [f'<a href="/{i}">{self.words(self.draw.randint(1, 4))}</a>' for i in range(n)]
        return "<ul>" + "".join(f"<li>{a}</li>" for a in each) + "</ul>" if self.draw.random() < 0.6 else " | ".join(each)

    def part(self, names: list[str], tag: str, inside: str) -> str:
        """A part of the page that isn't main text: as an element of its own kind, or as a ``div`` with a telling name."""
        if tag and self.draw.random() < 0.5:
            return f"<{tag}>{inside}</{tag}>"
        kind = self.draw.choice(["div", "div", "section", tag or "div"])
        return f"<{kind} {self.named(names)}>{inside}</{kind}>"

    def prose(self) -> str:
        return self.draw.choice(["<p>{}</p>", "{}", "<div>{}</div>", "<h3>{}</h3>"]).format(html.escape(self.sentences(3)))

    def own(self, tag: str, text: str) -> str:
        """A block of main text."""
        self.text.append(" ".join(text.split()))
        text = html.escape(text)
        if self.draw.random() < 0.2:
            text = f"<b>{text}" + "</b>" * self.closes
        elif self.draw.random() < 0.2:
            first, _, rest = text.partition(" ")
            text = f'<a href="#">{first}</a> {rest}'
        return f"<{tag}>{text}" + (f"</{tag}>" if self.closes or tag != "p" else "<br>")

    def main_block(self) -> str:
        kind = self.draw.random()
        if kind < 0.7:
            return self.own("p", self.sentences(6))
        if kind < 0.8:
            return self.own(self.draw.choice(["h2", "h3"]), self.words(4))
        if kind < 0.88:
            return "<ul>" + "".join(self.own("li", self.words(self.draw.randint(1, 9))) for _ in range(3)) + "</ul>"
        return self.own(self.draw.choice(["blockquote", "pre", "td", "figcaption"]), self.sentences(2))

    def advert(self) -> str:
        return self.part(ADVERT, "", self.prose())

    def comments(self) -> str:
        tag = self.draw.choice(["div", "li", "article"])
        each = "".join(f'<{tag} class="comment">{self.words(2)}<p>{html.escape(self.sentences(4))}</p></{tag}>' for _ in range(self.draw.randint(1, 5)))
        return self.part(COMMENTS, "", f"<h3>{self.words(2)}</h3>{each}")

    def menu(self) -> str:
        return self.part(MENU, "nav", self.links(self.draw.randint(2, 7)))

    def notice(self) -> str:
        return self.part(NOTICE, "dialog", self.prose() + self.draw.choice(["", f"<button>{self.words(1)}</button>"]))

    def sidebar(self) -> str:
        return self.part(SIDEBAR, "aside", "".join(self.prose() for _ in range(self.draw.randint(1, 3))) + self.draw.choice(["", self.links(5)]))

    def form(self) -> str:
        return self.part(FORM, "form", f"<p>{self.sentences(1)}</p><label>{self.words(2)}</label><input name=q><button>{self.words(1)}</button>")

    def page(self) -> tuple[str, str]:
        some = lambda chance, make: make() if self.draw.random() < chance else ""
        title = self.words(self.draw.randint(2, 9))
        before = [
            some(0.8, self.menu),
            some(0.6, lambda: self.part(HEADER, "header", f"{self.words(2)}<p>{self.sentences(1)}</p>" + self.links(3))),
            some(0.4, self.notice), some(0.5, self.advert), some(0.2, self.form), some(0.2, self.sidebar),
        ]
        self.draw.shuffle(before)
        heading = self.own("h1", title)
        inside = [f"<header>{heading}</header>" if self.draw.random() < 0.15 else heading, *(self.main_block() for _ in range(self.draw.randint(1, 12)))]
        extra = [some(0.25, self.advert), *(some(0.1, make) for make in (self.form, self.sidebar, self.notice, self.menu))]
        for part in filter(None, extra):
            inside.insert(self.draw.randint(1, len(inside)), part)
        wrapper = self.draw.choice(["section", "div", "", "", ""])
        inside = (f"<{wrapper}>{''.join(inside)}</{wrapper}>" if wrapper else "".join(inside)) + some(0.15, self.comments)
        kind = self.draw.random()
        if kind < 0.55:
            inside = f"<article>{inside}</article>"
        elif kind < 0.65:
            inside = f"<main>{inside}</main>"
        elif kind < 0.95:
            inside = f"<div {self.named(CONTENT)}>{inside}</div>"
        after = [
            some(0.4, self.comments), some(0.3, self.form), some(0.3, self.advert),
            some(0.5, self.sidebar), some(0.2, self.notice), some(0.2, self.menu),
        ]
        self.draw.shuffle(after)
        sign = self.draw.choice(["&copy; ", "", "Copyright "])
        after.append(some(0.9, lambda: self.part(FOOTER, "footer", f"{sign}{self.words(2)} &middot; {html.escape(self.sentences(2))}" + some(0.5, lambda: self.links(3)))))
        body = "".join(before) + inside + "".join(after)
        for _ in range(self.draw.randint(0, 2)):
            body = f'<div class="{self.draw.choice(WRAPPER)}">{body}</div>'
        return f"<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style></head><body>{body}</body></html>", "\n\n".join(self.text)


def labelled_pages(n: int, seed: int = 0) -> list[tuple[str, str]]:
    """``n`` pages, each with its main text: one block after the other, an empty line between them."""
    draw = random.Random(seed)
    return [_Writer(draw).page() for _ in range(n)]
