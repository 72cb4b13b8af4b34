"""Labelled pages to train the main-text model on.

Pages are assembled from common layouts. Every text block carries the answer: whether it
belongs to the article. The words are invented, since the model looks at markup and at the
shape of a text, never at its vocabulary.
"""

from __future__ import annotations

from random import Random

# Wrappers around a page's parts; {} takes the blocks.
ARTICLE = [
    "<article>{}</article>", "<main>{}</main>", "<main><article class='post'>{}</article></main>", "<div class='content'>{}</div>",
    "<div id='main'><div class='entry'>{}</div></div>", "<div class='article-body'>{}</div>", "<section class='story'>{}</section>", "<div>{}</div>",
]
AROUND = [
    "<nav><ul>{li}</ul></nav>", "<nav>{a}</nav>", "<div class='menu'><ul>{li}</ul></div>", "<header>{p}</header>", "<header><h1>{t}</h1></header>",
    "<div class='header'>{t}</div>", "<div id='top' class='site-header'>{p}</div>", "<aside>{p}</aside>", "<div class='sidebar'>{p}</div>",
    "<div class='sidebar'><ul>{li}</ul></div>", "<div class='ad'>{t}</div>", "<div class='advert'>{p}</div>", "<div class='ads banner'>{t}</div>",
    "<div class='sponsored promo'>{p}</div>", "<div class='cookie-notice'>{p}</div>", "<div class='notice'>{t}</div>", "<div role='alert'>{t}</div>",
    "<form><label>{t}</label><p>{t}</p></form>", "<div class='newsletter'><form>{p}</form></div>", "<div class='breadcrumbs'>{a}</div>",
    "<div class='share social'>{a}</div>",
]
AFTER = [
    "<footer>{p}</footer>", "<footer>&copy; {t}</footer>", "<div class='footer'>{p}</div>", "<div id='comments'><div class='comment'>{p}</div><div class='comment'>{p}</div></div>",
    "<section class='comments'>{p}{p}</section>", "<div class='related'><ul>{li}</ul></div>", "<ul class='comment-list'><li>{t}</li><li>{t}</li></ul>",
]
ARTICLE_BLOCKS = ["<p>{}</p>"] * 6 + ["<p>{}<br>{}</p>", "<p><b>{}</b> {}</p>", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li><li>{}</li></ul>",
                                      "<pre>{}</pre>", "<table><tr><td>{}</td><td>{}</td></tr></table>", "<p>{} <a href='x'>{}</a></p>", "<div>{}</div>"]


def labelled_pages(count: int = 400, seed: int = 7) -> list[str]:
    """Pages whose texts begin with a mark: \\x01, then 1 for the article or 0 for the rest."""
    random = Random(seed)
    word = lambda: "".join(random.choice(["ka", "lo", "mi", "re", "su", "ta", "ven", "dor"]) for _ in range(random.randint(1, 4)))
    line = lambda least, most: " ".join(word() for _ in range(random.randint(least, most))).capitalize() + random.choice([".", ".", ".", "", "!"])
    # a mark before each text says whose it is, and is read back in page order
    text = lambda mark, least, most: f"\x01{mark}{line(least, most)}"

    def part(layout: str) -> str:
        while "{" in layout:
            for name, make in (("{li}", lambda: "".join(f"<li><a href='x'>{text(0, 1, 3)}</a></li>" for _ in range(random.randint(2, 6)))),
                               ("{a}", lambda: f"<a href='x'>{text(0, 1, 3)}</a>"), ("{p}", lambda: f"<p>{text(0, 4, 60)}</p>"), ("{t}", lambda: text(0, 1, 14))):
                layout = layout.replace(name, make(), 1)
        return layout

    pages = []
    for _ in range(count):
        blocks = ["<h1>" + text(1, 3, 12) + "</h1>"] * random.choice([0, 1, 1]) + [
            b.replace("{}", "%s") for b in random.choices(ARTICLE_BLOCKS, k=random.randint(1, 9))]
        blocks = [b % tuple(text(1, 1, 70) for _ in range(b.count("%s"))) for b in blocks]
        for _ in range(random.choice([0, 0, 0, 1])):
            blocks.insert(random.randint(1, len(blocks)), part(random.choice(AROUND)))
        html = ("".join(part(x) for x in random.sample(AROUND, random.randint(0, 5))) + random.choice(ARTICLE).format("".join(blocks))
                + "".join(part(x) for x in random.sample(AROUND, random.randint(0, 2))) + "".join(part(x) for x in random.sample(AFTER, random.randint(0, 3))))
        pages.append(html)
    return pages
