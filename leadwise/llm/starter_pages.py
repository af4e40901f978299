"""Synthetic labelled pages for training the extractor until a team has labelled its own.

The pages follow common layouts and contain random words, since the model uses only structure and
text lengths. Each page marks its sections with semantic tags, descriptive class names, or neither.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from leadwise.session import create_local_df


class _PageBuilder:
    """Builds one HTML page and records its main-content blocks in `main_text`."""

    def __init__(self, seed: int):
        self.chance = random.Random(seed)
        self.markup = self.chance.choice(["tags", "tags", "names", "names", "none"])
        self.main_text: list[str] = []

    def sometimes(self, probability: float = 0.5) -> bool:
        return self.chance.random() < probability

    def words(self, min_words: int, max_words: int) -> str:
        count = self.chance.randint(min_words, max_words)
        return " ".join(self.chance.randbytes(3).hex() for _ in range(count))

    def part(self, tag: str, class_name: str, inner_html: str) -> str:
        if self.markup == "tags" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        if self.markup == "none":
            return f"<div>{inner_html}</div>"
        tag = self.chance.choice(["div", "div", "section", "x-part", tag])
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def links(self, max_words: int = 2) -> str:
        links = [
            f'<a href="/">{self.words(1, max_words)}</a>'
            for _ in range(self.chance.randint(2, 6))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.sometimes()
            else " | ".join(links)
        )

    def blurb(self, max_words: int = 30) -> str:
        text = self.words(2, max_words)
        return self.chance.choice(
            [text, f"<p>{text}</p>", f"<h3>{self.words(1, 3)}</h3><p>{text}"]
        )

    def comments(self) -> str:
        entries = [
            self.part(
                "div",
                "comment",
                f"<div>{self.words(1, 2)}</div><p>{self.words(3, 120)}</p>",
            )
            for _ in range(self.chance.randint(1, 4))
        ]
        if self.markup != "none" and self.sometimes():
            tag = self.chance.choice(["p", "div", "article"])
            entries = [f"<{tag}>{self.blurb(150)}</{tag}>" for _ in entries]
        return self.part(
            "div", "comments", f"<h2>{self.words(1, 2)}</h2>{''.join(entries)}"
        )

    def insert(self) -> str:
        """Return a boilerplate element, such as an ad, to insert between an article's blocks."""
        if self.markup == "none":
            return self.part("div", "", self.links(8))
        return self.chance.choice(
            [
                self.part("div", "ad", self.blurb()),
                self.part("div", "post-share", self.links()),
                self.part("aside", "related", self.blurb(60)),
                self.part("nav", "pagination", self.links()),
                self.part("footer", "entry-footer", self.blurb()),
                f'<p class="notice">{self.words(3, 40)}</p>',
                f"<form>{self.blurb()}<input></form>",
                f"<div hidden>{self.blurb()}</div>",
                self.inline_frame("ins", self.blurb(60)),
                self.inline_frame("x-part", self.blurb(60)),
            ]
        )

    def with_inline_part(self, text: str) -> str:
        """Wrap the end of `text` in an inline element, or insert inline boilerplate into it."""
        words = text.split()
        split_index = self.chance.randint(0, len(words))
        prefix = " ".join(words[:split_index])
        suffix = " ".join(words[split_index:])
        tag = self.chance.choice(["span", "x-part"])
        if self.sometimes(0.4):
            return f"{prefix} <{tag}{self.chance.choice([' class=text', ''])}>{suffix}</{tag}>"
        return f"{prefix} {self.inline_frame(tag, self.words(1, 25))} {suffix}"

    def inline_frame(self, tag: str, inner_html: str) -> str:
        attribute = self.chance.choice(
            ['class="ad"', 'class="ad"', 'class="post-share"', "hidden"]
        )
        return f"<{tag} {attribute}>{inner_html}</{tag}>"

    def block(self, tag: str, min_words: int, max_words: int) -> str:
        text = self.words(min_words, max_words)
        link_text = self.words(1, 3) if len(text) > 60 and self.sometimes(0.2) else ""
        self.main_text.append(f"{text} {link_text}".strip())
        if self.markup != "none" and self.sometimes(0.15):
            text = self.with_inline_part(text)
        inner_html = f'{text} <a href="/">{link_text}</a>'
        return f"<{tag}>{inner_html}</{tag}>" if tag else f"{inner_html}<br>"

    def passage(self) -> str:
        kind = self.chance.choice(
            "p p p p p p short heading list quote table bare section".split()
        )
        if kind == "list":
            tag = self.chance.choice(["ul", "ol"])
            return f"<{tag}>{self.block('li', 1, 15)}{self.block('li', 1, 15)}</{tag}>"
        if kind == "table":
            return f"<table><tr>{self.block('th', 1, 3)}{self.block('td', 1, 8)}</tr></table>"
        if kind == "section":
            tag = self.chance.choice(["section", "div", "blockquote", "figure"])
            return f"<{tag}>{self.block('p', 5, 60)}{self.passage()}</{tag}>"
        if kind == "heading":
            return self.block(self.chance.choice(["h2", "h3", "h4"]), 1, 8)
        if kind == "quote":
            return self.block(self.chance.choice(["blockquote", "pre", "div"]), 3, 60)
        return self.block(
            "" if kind == "bare" else "p", 1, 6 if kind == "short" else 90
        )

    def article(self) -> str:
        headline = self.block("h1", 2, 12) if self.sometimes(0.85) else ""
        if headline and self.markup == "tags" and self.sometimes(0.2):
            headline = f"<header>{headline}{self.part('div', 'byline', self.words(2, 5))}</header>"
        body = self.block("p", 30 if self.markup == "none" else 1, 90)
        for _ in range(self.chance.choice([0, 1, 2, 4, 6, 9])):
            body += (self.insert() if self.sometimes(0.2) else "") + self.passage()
        if self.sometimes(0.25):
            body = self.part("div", "entry-content", body)
        if self.markup != "none" and self.sometimes(0.2):
            body += self.comments()
        return self.part(
            self.chance.choice(["article", "article", "main"]), "post", headline + body
        )

    def page(self) -> str:
        def join_random_subset(*fragments: str) -> str:
            return "".join(fragment for fragment in fragments if self.sometimes())

        site_title = self.chance.choice(
            [self.blurb(8), f'<h1><a href="/">{self.words(1, 2)}</a></h1>']
        )
        header = join_random_subset(
            self.part("div", "cookie-notice", self.blurb(40)),
            self.part(
                "header", "masthead", site_title + join_random_subset(self.links())
            ),
            self.part("nav", "menu", self.links()),
            self.part("div", "ad", self.blurb()),
        )
        content = (self.article() if self.sometimes(0.95) else "") + join_random_subset(
            self.comments()
        )
        if self.sometimes(0.4):
            content = self.part("main", "content", content)
        sidebar = join_random_subset(
            self.part(
                "aside", "sidebar", self.blurb(80) + join_random_subset(self.links(8))
            )
        )
        content = sidebar + content if self.sometimes() else content + sidebar
        if self.sometimes(0.3):
            content = self.part(
                "div", self.chance.choice(["page", "with-sidebar"]), content
            )
        footer = join_random_subset(
            f"<form>{self.blurb()}<input></form>",
            self.part(
                "footer", "footer", self.blurb() + join_random_subset(self.links())
            ),
        )
        return f"<html><body>{header}{content}{footer}</body></html>"


def generate_synthetic_pages(
    spark: SparkSession, count: int = 750, first_seed: int = 0
) -> DataFrame:
    """Generate deterministic training rows for `train_extractor`."""
    builders = map(_PageBuilder, range(first_seed, first_seed + count))
    rows = [(builder.page(), "\n".join(builder.main_text)) for builder in builders]
    return create_local_df(spark, rows, "html string, text string")
