"""Made-up web pages with known main text, to fit the page model on."""

from __future__ import annotations

import random
from collections.abc import Iterator

SYLLABLES = "ka lo mi re tu san ver den ol pri ast un".split()
NAMES = {
    "nav": ["nav", "main-menu", "navbar", "breadcrumbs", "top-nav menu"],
    "header": ["header", "masthead", "site-header", "top-banner"],
    "footer": ["footer", "site-footer", "copyright", "footer-links"],
    "side": ["sidebar", "widget", "related-posts", "right-rail", "recommended"],
    "ad": ["ad", "ads", "advert", "sponsored", "ad-slot"],
    "notice": ["cookie-notice", "consent", "popup", "gdpr-overlay", "notice"],
    "comments": ["comments", "comment-list", "disqus", "replies"],
    "form": ["newsletter", "search-form", "login", "subscribe"],
    "main": ["content", "post-body", "entry-content", "article-body", "main", "story"],
}
SEMANTIC = {"nav": "nav", "header": "header", "footer": "footer", "side": "aside", "form": "form",
            "comments": "section", "main": "article"}


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + rng.choice([".", ".", ".", "!", ""])


def _open(rng: random.Random, kind: str) -> tuple[str, str]:
    """Start and end tag: by meaning, by name, or both."""
    tag = SEMANTIC.get(kind, "div") if rng.random() < 0.6 else "div"
    named = tag == "div" or rng.random() < 0.4
    name = f' {rng.choice(["class", "id"])}="{rng.choice(NAMES[kind])}"' if named else ""
    return f"<{tag}{name}>", f"</{tag}>"


def _links(rng: random.Random) -> str:
    items = "".join(f'<li><a href="/{i}">{_words(rng, 1, 4)}</a></li>' for i in range(rng.randint(2, 12)))
    return f"<ul>{items}</ul>"


def _around(rng: random.Random, kind: str) -> str:
    start, end = _open(rng, kind)
    prose = "".join(f"<p>{_words(rng, 3, 40)}</p>" for _ in range(rng.randint(1, 5)))
    short = _words(rng, 2, 14)
    body = {
        "nav": lambda: _links(rng),
        "header": lambda: rng.choice([f"<h1>{_words(rng, 1, 3)}</h1>", short]) + rng.choice(["", _links(rng)]),
        "footer": lambda: rng.choice([f"&copy; {short}", f"<p>{short}</p>", _links(rng) + short]),
        "side": lambda: f"<h3>{_words(rng, 1, 3)}</h3>" + rng.choice([_links(rng), prose]),
        "ad": lambda: rng.choice([short, f"<p>{short}</p>", f'<a href="/x">{short}</a>']),
        "notice": lambda: rng.choice([short, f"<p>{short}</p>"]) + "<button>OK</button>",
        "comments": lambda: f"<h3>{_words(rng, 1, 2)}</h3>" + "".join(
            rng.choice([f"<div><p>{_words(rng, 2, 60)}</p></div>", f"<p>{_words(rng, 2, 60)}</p>"])
            for _ in range(rng.randint(1, 6))),
        "form": lambda: f"<label>{short}</label><input name=q><p>{_words(rng, 2, 8)}</p>",
    }[kind]()
    return start + body + end


def _main(rng: random.Random) -> tuple[str, set[str]]:
    # Plain pages have their article right in the body.
    start, end = _open(rng, "main") if rng.random() < 0.85 else ("", "")
    parts, texts = [], set()

    def add(pattern: str, least: int, most: int) -> None:
        text = _words(rng, least, most)
        texts.add(text)
        parts.append(pattern.format(text))

    add("<h1>{}</h1>", 1, 12)
    for _ in range(rng.choice([1, 2, 4, 8, 16])):
        kind = rng.random()
        if kind < 0.8:
            add(rng.choice(["<p>{}</p>", "<p><b>{}<br>", "<p>{}"]), 1, rng.choice([3, 30, 150]))
        elif kind < 0.88:
            add("<h2>{}</h2>", 1, 6)
        elif kind < 0.94:
            add("<blockquote>{}</blockquote>", 4, 30)
        else:
            parts.append("<ul>")
            for _ in range(rng.randint(2, 5)):
                add("<li>{}</li>", 2, 15)
            parts.append("</ul>")
        if rng.random() < 0.06:
            parts.append(_around(rng, rng.choice(["ad", "form", "side"])))
    body = start + "".join(parts) + end
    if rng.random() < 0.3:
        body = f"<main>{body}</main>" if rng.random() < 0.5 else f'<div class="page">{body}</div>'
    return body, texts


def sample_pages(number: int, seed: int) -> Iterator[tuple[str, set[str]]]:
    """Pages and the text blocks that belong to their article."""
    rng = random.Random(seed)
    for _ in range(number):
        body, texts = _main(rng)
        if rng.random() < 0.05:
            yield f"<body>{body}", texts
            continue
        before = [_around(rng, k) for k in ("header", "nav", "notice", "ad", "form") if rng.random() < 0.5]
        after = [_around(rng, k) for k in ("comments", "side", "ad", "form", "notice") if rng.random() < 0.4]
        page = "".join([*before, body, *after, _around(rng, "footer") if rng.random() < 0.9 else ""])
        if rng.random() < 0.3:
            page = f'<div id="wrapper">{page}</div>'
        yield f"<html><head><title>{_words(rng, 1, 6)}</title></head><body>{page}</body></html>", texts
