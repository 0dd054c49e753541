"""Labelled web pages from which the main-text extractor learns.

Each page is put together from the parts below, as sites do it: a part is the
markup of one element, and ``data-main`` says whether the text inside belongs to
the article. ``{links}``, ``{line}``, ``{sentence}`` and ``{text}`` are filled with invented words;
what they say doesn't matter, only their length, links and punctuation.
"""

from __future__ import annotations

import random
import re

# Around the article. Names parted by | are alternatives.
BEFORE = [
    "<nav><ul>{links}</ul></nav>",
    "<nav class='navbar|menu|main-nav|breadcrumb|breadcrumbs'>{links}</nav>",
    "<div class='nav|menu|navigation|topbar|site-nav|breadcrumb'><ul>{links}</ul></div>",
    "<header><h1><a href='/'>{line}</a></h1><p>{sentence}</p></header>",
    "<header class='site-header|masthead|page-header|banner'><div>{line}</div>{links}</header>",
    "<div id='header|masthead|site-header|top'><h2>{line}</h2><p>{sentence}</p></div>",
    "<div class='ad|ads|advert|advertisement|ad-slot|banner-ad|sponsored|sponsor|promo'>{sentence}</div>",
    "<div class='cookie|cookie-notice|cookie-banner|consent|gdpr|notice|notification|alert|announcement'><p>{sentence}</p><button>{line}</button></div>",
    "<div role='alert|banner|navigation|dialog'>{sentence}</div>",
    "<form><label>{line}</label><input name='q'><button>{line}</button></form>",
    "<section class='notice|alert|hero|banner'><p>{text}</p></section>",
    "<noscript><p>{sentence}</p></noscript>",
]
AFTER = [
    "<aside><h3>{line}</h3><ul>{links}</ul></aside>",
    "<aside><p>{text}</p></aside>",
    "<aside class='sidebar|widget|related|promo'><p>{text}</p><ul>{links}</ul></aside>",
    "<div class='sidebar|side-bar|widget|rail|related|related-posts|recommended|trending|popular'><h3>{line}</h3><p>{sentence}</p>{links}</div>",
    "<div id='sidebar|secondary|related|right'><p>{text}</p></div>",
    "<section class='comments|comment-list|responses|discussion'><h3>{line}</h3><div class='comment'><p>{text}</p></div><div class='comment'><p>{sentence}</p></div></section>",
    "<div id='comments|disqus|comment-section|replies'><ol><li>{text}</li><li><b>{line}</b><p>{sentence}</p></li></ol></div>",
    "<ul class='comments|comment-list|commentlist|replies'><li>{text}</li><li>{sentence}</li></ul>",
    "<div class='comment|reply|user-comment'><p>{text}</p></div>",
    "<form class='newsletter|subscribe|signup|contact|login|search'><p>{sentence}</p><label>{line}</label><select><option>{line}</option></select><button>{line}</button></form>",
    "<div class='newsletter|subscribe|signup|share|social|share-buttons|tags|pagination|pager'><p>{sentence}</p>{links}</div>",
    "<footer>&copy; {line} &middot; {sentence}</footer>",
    "<footer class='footer|site-footer'><p>{text}</p><ul>{links}</ul></footer>",
    "<div class='footer|site-footer|copyright|legal|disclaimer'><p>&copy; {sentence}</p>{links}</div>",
    "<div id='footer|colophon|bottom'>{sentence}{links}</div>",
    "<div class='ad|ads|advert|advertisement|sponsored|promo|promotion'><p>{text}</p></div>",
]
# Around the article's own blocks. An element without a telling name leaves it to the text.
HOLDERS = [
    "<article>{body}</article>",
    "<article>{body}</article>",
    "<main>{body}</main>",
    "<main><article>{body}</article></main>",
    "<article class='post|entry|story|hentry'>{body}</article>",
    "<div class='content|article|post|entry|entry-content|post-content|article-body|post-body|story|main-content'>{body}</div>",
    "<div id='content|main|main-content|article|story|primary'><div>{body}</div></div>",
    "<section class='content|article|post|story'>{body}</section>",
    "<div role='main|article'>{body}</div>",
    "<div itemprop='articleBody'><section>{body}</section></div>",
    "<div>{body}</div>",
    "<table><tr><td>{body}</td></tr></table>",
]
BLOCKS = [
    *["<p>{text}</p>"] * 8, "<p>{sentence}</p>", "<p>{line}</p>", "<p>{text}", "<p><b>{line}<br>", "<h2>{line}</h2>",
    "<h3>{line}</h3>", "<ul><li>{sentence}</li><li>{line}</li></ul>", "<ol><li>{text}</li><li>{sentence}</li></ol>",
    "<blockquote>{text}</blockquote>", "<blockquote><p>{sentence}</p></blockquote>", "<pre>{text}</pre>", "<div>{text}</div>",
    "<figure><img src='a.png'><figcaption>{sentence}</figcaption></figure>", "<section><h2>{line}</h2><p>{text}</p></section>",
    "<table><tr><th>{line}</th><td>{line}</td></tr></table>", "<p>{text} <a href='/x'>{line}</a> {sentence}</p>",
    "<header><h1>{line}</h1></header>", "<dl><dt>{line}</dt><dd>{sentence}</dd></dl>",
]

_ALTERNATIVES = re.compile(r"'([\w-]+(?:\|[\w-]+)+)'")


def example_pages(count: int = 600, seed: int = 5) -> list[str]:
    """``count`` labelled pages; the same seed gives the same pages."""
    rng = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("".join(rng.choices("aeiounrstlmd", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most)))

    def links() -> str:
        item = rng.choice(["<li><a href='/x'>{}</a></li>", "<a href='/x'>{}</a> ", "<div><a href='/x'>{}</a></div>"])
        return "".join(item.format(words(1, 3).title()) for _ in range(rng.randint(2, 7)))

    def filled(part: str) -> str:
        part = _ALTERNATIVES.sub(lambda m: f"'{rng.choice(m[1].split('|'))}'", part)
        for name, fill in (
            ("{links}", links),
            ("{line}", lambda: words(1, 9).capitalize()),
            ("{sentence}", lambda: words(1, 16).capitalize() + "."),
            ("{text}", lambda: ". ".join(words(2, 20).capitalize() for _ in range(rng.randint(1, 9))) + "."),
        ):
            while name in part:
                part = part.replace(name, fill(), 1)
        return part

    def marked(part: str, main: int) -> str:
        return re.sub(r"^<\w+", rf"\g<0> data-main={main}", part)

    pages = []
    for _ in range(count):
        blocks = ["<h1>{line}</h1>"] * (rng.random() < 0.8) + rng.choices(BLOCKS, k=rng.randint(1, 9))
        # Some sites put adverts, related links or comments inside the article.
        for _ in range(rng.choice([0, 1, 2, 3])):
            blocks.insert(rng.randint(1, len(blocks)), marked(rng.choice([*AFTER, BEFORE[6], BEFORE[7]]), 0))
        article = marked(rng.choice(HOLDERS), 1).replace("{body}", "".join(blocks))
        around = [marked(p, 0) for p in rng.sample(BEFORE, rng.choice([0, 0, 1, 2, 3, 4]))]
        around += [article] + [marked(p, 0) for p in rng.sample(AFTER, rng.randint(0, 5))]
        body = "".join(map(filled, around))
        pages.append(f"<html><head><title>{words(2, 8)}</title></head><body>{rng.choice(['<div>', ''])}{body}</body></html>")
    return pages
