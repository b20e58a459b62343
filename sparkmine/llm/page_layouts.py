"""Composed web pages whose article is known, as training data for the block labeller.

No table says which block of a page belongs to its article, so pages are put
together from common layouts: an article in one of many wrappings, among menus,
headers, footers, side columns, notices, adverts, forms and reader comments.
Words are random syllables, so only structure, lengths and a few telling words
can be learnt.
"""

from __future__ import annotations

import random

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo za an en in on un er es ti al or".split()
# Class names and telling words of each kind of part, in the languages that pages commonly use.
MAIN_NAMES = "content article post entry story text body main page single news blog".split()
PARTS = {
    "menu": ("nav ul div", "nav menu navbar navigation topnav breadcrumb tabs", "Home About Contact Kontakt Accueil Inicio"),
    "header": ("header div", "header masthead top brand logo siteheader", "Welcome Search Login Willkommen Bienvenue"),
    "footer": ("footer div", "footer bottom copyright legal sitefooter", "© Copyright Impressum Privacy Datenschutz Mentions Aviso"),
    "side": ("aside div section", "sidebar aside related widget popular recommended teaser more", "Related Popular Mehr Lire Relacionado"),
    "notice": ("div section dialog p", "notice cookie consent banner alert popup message gdpr", "cookies accept Cookies akzeptieren accepter aceptar"),
    "advert": ("div aside section", "ad ads advert advertisement sponsored promo promotion sponsor", "Sponsored Anzeige Publicité Publicidad Buy"),
    "form": ("form div", "form newsletter subscribe signup search login", "Email Subscribe Name Send Abonnieren Envoyer Enviar"),
    "comments": ("section div ol", "comments comment discussion replies respond reader thread", "Reply says Antworten Répondre Responder"),
}


class Composer:
    """Pages with one mark per block of text: whether it belongs to the article."""

    def __init__(self, seed: int):
        r = self.random = random.Random(seed)
        self.known = ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) + r.choice([*[""] * 10, ",", ".", ".", "!"]) for _ in range(30_000)]

    def words(self, least: int, most: int) -> str:
        r = self.random
        return " ".join(r.choices(self.known, k=int(least * (most / least) ** r.random()))).capitalize() + r.choice(["", ".", ".", "."])

    def opening(self, tag: str, names: str, named: float = 0.8) -> str:
        r = self.random
        return f'<{tag} {r.choice(["class", "class", "id"])}="{r.choice(names.split())}">' if r.random() < named else f"<{tag}>"

    def add(self, html: str, marks: list[bool], main: bool = False) -> None:
        self.html.append(html)
        marks.append(main)

    def part(self, kind: str, marks: list[bool]) -> None:
        """One part that is no article, with short or long texts, lists and links."""
        r = self.random
        tags, names, hints = PARTS[kind]
        tag = r.choice(tags.split())
        own = tag in ("nav", "header", "footer", "aside", "form")
        self.html.append(self.opening(tag, names, 0.5 if own else 1.0))
        text = lambda most: (r.choice(hints.split()) + " " if r.random() < 0.5 else "") + self.words(1, most)
        links = {"menu": 1.0, "footer": 0.5, "side": 0.6, "header": 0.3}.get(kind, 0.1)
        if r.random() < 0.35 and tag not in ("ul", "ol", "p"):
            self.add(text(80 if kind in ("comments", "side", "advert", "notice") else 12), marks)
        else:
            inner = "li" if tag in ("ul", "ol") or r.random() < links else "span" if tag == "p" else r.choice(["p", "p", "div"])
            listed = inner == "li" and tag not in ("ul", "ol")
            self.html.append("<ul>" if listed else "")
            for _ in range(1 if inner == "span" else r.randint(1, 9)):
                shown = text(6 if inner == "li" and kind != "comments" else 60 if kind in ("comments", "side", "advert", "notice") else 12)
                self.add(f"<{inner}>" + (f'<a href="/x">{shown}</a>' if r.random() < links else shown) + f"</{inner}>", marks)
            self.html.append("</ul>" if listed else "")
        if kind == "form":
            self.html.append('<input name="q">')
            self.add(f"<button>{text(2)}</button>", marks)
        self.html.append(f"</{tag}>")

    def article(self, marks: list[bool]) -> None:
        r = self.random
        tag = r.choice(["article", "article", "main", "div", "section"])
        outer = r.random() < 0.3
        self.html.append('<div class="wrapper">' if outer else "")
        self.html.append(self.opening(tag, " ".join(MAIN_NAMES), 0.4 if tag in ("article", "main") else 0.9))
        if r.random() < 0.85:
            title = f"<h1>{self.words(1, 20)}</h1>"
            self.add(f"<header>{title}</header>" if r.random() < 0.15 else title, marks, True)
        longest = r.choice([120, 120, 120, 8])  # some articles have short lines only
        for _ in range(int(30 ** r.random())):
            kind = r.random()
            if kind < 0.8:
                text = self.words(1, longest)
                text = r.choice([text, text, text, f"<b>{text}<br>", f'{text} <a href="/y">{self.words(1, 3)}</a>', f"<em>{text}</em>"])
                self.add(f"<p>{text}" + ("</p>" if r.random() < 0.8 else ""), marks, True)
            elif kind < 0.9:
                self.add(f"<h2>{self.words(1, 8)}</h2>", marks, True)
            elif kind < 0.95:
                self.html.append("<ul>")
                for _ in range(r.randint(1, 5)):
                    self.add(f"<li>{self.words(1, 25)}</li>", marks, True)
                self.html.append("</ul>")
            else:
                self.add(f"<blockquote>{self.words(3, 60)}</blockquote>", marks, True)
            if r.random() < 0.03:
                self.part(r.choice(["advert", "form", "side"]), marks)
        self.html.append(f"</{tag}>" + ("</div>" if outer else ""))

    def page(self) -> tuple[str, list[bool]]:
        r, marks = self.random, []
        self.html = ["<!DOCTYPE html><html><head><title>x</title></head><body>"]
        before = [k for k in ("notice", "header", "menu", "advert", "side", "form") if r.random() < 0.45]
        after = [k for k in ("side", "comments", "form", "advert", "footer", "notice", "menu") if r.random() < 0.45]
        r.shuffle(before)
        for kind in before:
            self.part(kind, marks)
        if r.random() < 0.97:
            self.article(marks)
        for kind in after:
            self.part(kind, marks)
        return "".join(self.html) + r.choice(["</body></html>", ""]), marks
