"""Labelled example pages from which the main-text model learns.

The pages are made up: common page furniture around a main text, in many
combinations. ``data-main`` marks what belongs to the main text (1) and what
does not (0); it holds for everything inside until the next mark. Words carry
no meaning, so that the model learns from structure and not from language.
"""

from __future__ import annotations

import random
import re

ITEM = re.compile(r"<li>(?:(?!</li>).)*</li>|<p>(?:(?!</p>).)*</p>|<a href=x>\{\}</a>(?! \{\})")

NAMES = re.compile(r'(?:class|id)="([^"]*)"')

MAIN = (
    "<article data-main=1>{}</article>",
    "<main><article data-main=1>{}</article></main>",
    "<main data-main=1>{}</main>",
    '<div id="content" data-main=1>{}</div>',
    '<div class="post-content entry-content" data-main=1>{}</div>',
    '<section class="article-body" data-main=1>{}</section>',
    '<div class="story text" data-main=1>{}</div>',
    '<div class="wrapper"><div class="main" data-main=1>{}</div></div>',
    '<div class="container"><article class="post" data-main=1><div class="body">{}</div></article></div>',
    "<div data-main=1>{}</div>",
    "<table><tr><td data-main=1>{}</td></tr></table>",
)
PARTS = (
    "<p>{}</p>",
    "<p>{}</p>",
    "<p>{}</p>",
    "<p>{} <a href=x>{}</a> {}</p>",
    "<p><b>{}</b> {} <em>{}</em></p>",
    "<h1>{}</h1>",
    "<h2>{}</h2>",
    "<h3>{}</h3>",
    "<ul><li>{}</li><li>{}</li></ul>",
    "<ol><li><a href=x>{}</a></li><li>{}</li></ol>",
    "<blockquote><p>{}</p></blockquote>",
    "<pre><code>{}</code></pre>",
    "<table><thead><tr><th>{}</th></tr></thead><tbody><tr><td>{}</td><td>{}</td></tr></tbody></table>",
    "<figure><img src=x><figcaption>{}</figcaption></figure>",
    "<dl><dt>{}</dt><dd>{}</dd></dl>",
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "<section><h2>{}</h2><p>{}</p></section>",
    "{}<br>{}",
    "<span>{}</span>",
)
FURNITURE = (
    "<nav><ul><li><a href=x>{}</a></li><li><a href=x>{}</a></li></ul></nav>",
    '<div class="menu"><a href=x>{}</a> <a href=x>{}</a></div>',
    '<ul class="navigation nav navbar menu"><li><a href=x>{}</a></li><li><a href=x>{}</a></li></ul>',
    '<div class="breadcrumb breadcrumbs nav"><a href=x>{}</a> {}</div>',
    "<header><h1>{}</h1><p>{}</p></header>",
    '<div id="header masthead top"><a href=x>{}</a><p>{}</p></div>',
    "<footer><p>{}</p><a href=x>{}</a></footer>",
    "<footer>{}</footer>",
    '<div class="footer copyright bottom">{}</div>',
    "<aside><h3>{}</h3><p>{}</p></aside>",
    '<div class="sidebar"><h2>{}</h2><p>{}</p><ul><li>{}</li></ul></div>',
    '<div class="widget"><p>{}</p></div>',
    '<div class="cookie cookies notice consent"><p>{}</p><button>{}</button></div>',
    '<div class="notice">{}</div>',
    '<div class="gdpr banner popup modal" role="dialog"><p>{}</p></div>',
    '<div role="alert" class="alert"><p>{}</p></div>',
    '<div class="ad">{}</div>',
    '<div class="ads advert"><p>{}</p><a href=x>{}</a></div>',
    '<section class="advertisement sponsored"><h2>{}</h2><p>{}</p></section>',
    '<div class="promo sponsor"><p>{}</p></div>',
    "<form><label>{}</label><input><select><option>{}</option></select><button>{}</button></form>",
    '<form class="search newsletter subscribe"><p>{}</p><textarea>{}</textarea></form>',
    '<div class="newsletter subscribe signup"><p>{}</p></div>',
    '<section class="comments" id="comments"><h2>{}</h2><div class="comment"><p>{}</p></div></section>',
    '<div class="comment-list comments"><article class="comment"><p>{}</p><p>{}</p></article></div>',
    '<ol class="commentlist"><li class="comment"><p>{}</p></li></ol>',
    '<div id="disqus_thread" class="reader responses discussion"><p>{}</p></div>',
    '<div class="share social"><a href=x>{}</a></div>',
    '<div class="related recommended"><h3>{}</h3><a href=x>{}</a><p>{}</p></div>',
    '<div role="navigation"><a href=x>{}</a></div>',
    '<div role="complementary"><p>{}</p></div>',
    '<div role="contentinfo"><p>{}</p></div>',
    '<div role="banner"><p>{}</p></div>',
    "<noscript><p>{}</p></noscript>",
    "<button>{}</button>",
    # Menus that only their links give away.
    "<ul><li><a href=x>{}</a></li><li><a href=x>{}</a></li></ul>",
    "<div><a href=x>{}</a> <a href=x>{}</a> <a href=x>{}</a></div>",
    "<table><tr><td><a href=x>{}</a><br><a href=x>{}</a></td></tr></table>",
    '<div id="top">{}</div>',
    '<div class="bottom">{}</div>',
)


def labelled_pages(count: int = 600, seed: int = 11) -> list[str]:
    """``count`` pages that mix main texts and furniture, also furniture inside the main text."""
    rnd = random.Random(seed)

    def names(m: re.Match) -> str:
        """Sites use any one or more of an element's usual names, as class or id."""
        words = m[1].split()
        return f'{rnd.choice(("class", "class", "id"))}="{" ".join(rnd.sample(words, rnd.randrange(1, len(words) + 1)))}"'

    def filled(pattern: str) -> str:
        # Lists and paragraphs come in any number, in main texts and around them.
        pattern = NAMES.sub(names, pattern)
        pattern = ITEM.sub(lambda m: m[0] * rnd.choice((1, 1, 2, 3, 6, 15)), pattern)
        # Links are short; other text has any length.
        return "".join(part + ("w " * rnd.choice((1, 2, 5) if part.endswith("<a href=x>") else (1, 2, 5, 20, 60)) if more else "") for part, more in _slots(pattern))

    def furniture(most: int) -> list[str]:
        chosen = [filled(rnd.choice(FURNITURE)) for _ in range(rnd.randrange(most + 1))]
        return [f.replace(">", " data-main=0>", 1) for f in chosen]

    pages = []
    for _ in range(count):
        # Some articles are short, and hold more furniture of their own than text.
        inside = [filled(rnd.choice(PARTS)) for _ in range(rnd.choice((1, 2, rnd.randrange(1, 8))))]
        for extra in furniture(rnd.choice((1, 4, 7))):
            inside.insert(rnd.randrange(len(inside) + 1), extra)
        main = NAMES.sub(names, rnd.choice(MAIN)).replace("{}", "".join(inside))
        around = furniture(4), furniture(4)
        body = "".join([*around[0], main, *around[1]])
        if rnd.random() < 0.1:
            pages.append(main)
            continue
        pages.append(f"<html><body data-main=0>{rnd.choice(('{}', '<div class=page>{}</div>', '<div id=wrapper>{}</div>')).format(body)}</body></html>")
    return pages


def _slots(pattern: str) -> list[tuple[str, bool]]:
    parts = pattern.split("{}")
    return [(p, i < len(parts) - 1) for i, p in enumerate(parts)]
