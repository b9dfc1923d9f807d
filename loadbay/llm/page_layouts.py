"""Generate labelled HTML pages by rendering corpus text in random layouts, avoiding manual annotation.

Articles, adverts, notices and comments use the same text, so the classifier cannot separate them by topic. Layouts
use semantic tags, only class names or neither, so it must also learn from position and context.
"""

import html
import random
import re
import string

from loadbay.llm.html_blocks import LABEL_ATTRIBUTE

# Maps each page component to its semantic tag and commonly used CSS class names.
_LAYOUT_ELEMENTS = {
    "page": (
        "div",
        "page wrapper container site layout row sidebar-right nav-fixed site-content",
    ),
    "main": ("main", "main content primary main-content column"),
    "article": (
        "article",
        "article post entry story content blog-post node sidebar-layout-content",
    ),
    "body": (
        "section",
        "article-body entry-content post-body story-text prose section",
    ),
    "heading": ("header", "entry-header post-header article-head title"),
    "byline": ("div", "byline meta post-meta"),
    "header": ("header", "header site-header masthead topbar top banner"),
    "menu": (
        "nav",
        "nav menu navbar navigation main-menu breadcrumbs pagination links",
    ),
    "notice": ("div", "cookie-banner consent notice alert gdpr popup modal disclaimer"),
    "advert": ("div", "ad ads advert ad-slot advertisement sponsored promo banner"),
    "share": ("div", "share social share-buttons tags toolbar"),
    "related": ("aside", "related related-posts recommended more popular trending"),
    "sidebar": ("aside", "sidebar side rail widget-area secondary"),
    "box": ("section", "widget box card module item text content"),
    "form": ("form", "newsletter subscribe signup search login comment-form"),
    "comments": (
        "section",
        "comments comment-list discussion responses replies thread",
    ),
    "comment": ("article", "comment comment-body reply item post"),
    "footer": ("footer", "footer site-footer foot bottom legal copyright"),
}
# Common boilerplate phrases by page component.
_BOILERPLATE_PHRASES = {
    "menu": "Home|About us|Contact|News|Log in|Sign up|Privacy policy|Terms of use|Next|Previous|Skip to content",
    "notice": "We use cookies to improve your experience.|By using this site you accept our cookie policy.|Accept all",
    "advert": "Advertisement|Sponsored|Buy now and save 20%|Limited offer: click here",
    "share": "Share|Share this article|Tweet|Print|Email|Follow us|Tags:",
    "related": "Related articles|Read more|You may also like|Most popular|Recent posts|Archive",
    "form": "Subscribe to our newsletter|Your email|Search|Send|Leave a reply|Name|Submit",
    "comments": "Comments|3 comments|12 responses|Reader comments|Join the discussion",
    "comment": "says:|wrote:|2 days ago|Reply|Posted on 3 May",
    "footer": "All rights reserved.|Copyright 2024|Powered by|Imprint",
}


class SyntheticPageGenerator:
    """Generates random labelled HTML pages from sample paragraphs."""

    def __init__(self, paragraphs: list[str], seed: int):
        self._paragraphs = paragraphs
        self._random = random.Random(seed)
        self._style = "semantic"
        self._stock_share = 0.0
        self._spelling = {}

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _maybe(self, probability: float, build) -> str:
        return build() if self._chance(probability) else ""

    def _several(
        self, min_count: int, max_count: int, build, separator: str = ""
    ) -> str:
        return separator.join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _prose(self, min_words: int = 3, max_words: int = 90) -> str:
        num_words = self._random.randint(min_words, max_words)
        words = " ".join(
            self._random.choice(self._paragraphs).split(" ", num_words)[:num_words]
        )
        return html.escape(words.translate(self._spelling)) + "." * (
            max_words > 20 and self._chance(0.5)
        )

    def _wording(self, component: str, max_words: int = 3) -> str:
        use_boilerplate = self._chance(self._stock_share)
        return (
            self._random.choice(_BOILERPLATE_PHRASES[component].split("|"))
            if use_boilerplate
            else self._prose(1, max_words)
        )

    def _link(self, text: str) -> str:
        return f'<a href="/">{text}</a>'

    def _leaf(self, tags: str, text: str) -> str:
        tag = self._random.choice(tags.split())
        return f"<{tag}>{text}</{tag}>"

    def _part(self, component: str, inner_html: str, label: int | None = 0) -> str:
        semantic_tag, class_names = _LAYOUT_ELEMENTS[component]
        style = (
            self._style
            if self._chance(0.9)
            else self._random.choice(["semantic", "named", "plain"])
        )
        tag = (
            semantic_tag
            if style == "semantic" or (component == "form" and self._chance(0.8))
            else "div"
        )
        if style == "named" or (
            style == "semantic" and (tag in ("div", "section") or self._chance(0.4))
        ):
            class_name = self._random.choice(class_names.split())
        else:
            class_name = self._maybe(
                0.6, lambda: "".join(self._random.choices(string.ascii_lowercase, k=4))
            )
        label_attr = "" if label is None else f' {LABEL_ATTRIBUTE}="{label}"'
        return f'<{tag} class="{class_name}"{label_attr}>{inner_html}</{tag}>'

    def _links(self, component: str, max_words: int = 2) -> str:
        def build_link() -> str:
            return self._link(self._wording(component, max_words))

        if self._chance(0.6):
            return f"<ul>{self._several(2, 6, lambda: f'<li>{build_link()}</li>')}</ul>"
        if self._chance(0.3):
            return self._several(2, 5, lambda: self._leaf("div p", build_link()))
        return self._several(
            2, 6, build_link, self._random.choice([" ", " | ", " &gt; "])
        )

    def _menu(self) -> str:
        return self._part("menu", self._links("menu"))

    def _header(self, site_name: str) -> str:
        title = self._leaf(
            "div div p h1 h2", self._link(site_name) if self._chance(0.6) else site_name
        )
        tagline = self._maybe(0.4, lambda: self._leaf("p div", self._prose(3, 14)))
        return self._part(
            "header",
            title
            + tagline
            + self._maybe(0.6, self._menu)
            + self._maybe(0.15, self._form),
        )

    def _banner(self) -> str:
        component = self._random.choice(["notice", "advert"])
        text = (
            f"{self._maybe(0.5, lambda: self._wording(component))} {self._prose(4, 40)}"
        )
        action = self._maybe(
            0.4, lambda: self._leaf("button a", self._wording(component))
        )
        return self._part(component, self._leaf("p span span a", text) + action)

    def _form(self) -> str:
        intro = self._maybe(
            0.6, lambda: self._leaf("p h3 div", self._wording("form", 25))
        )
        fields = self._several(
            0, 2, lambda: f"<label>{self._wording('form')}</label><input>"
        )
        return self._part(
            "form", f"{intro}{fields}<button>{self._wording('form')}</button>"
        )

    def _related(self, component: str = "related") -> str:
        def build_teaser() -> str:
            title = self._leaf("h3 h4 div", self._link(self._prose(3, 9)))
            return self._leaf("div article li", f"{title}<p>{self._prose(6, 30)}</p>")

        items = (
            self._several(1, 3, build_teaser)
            if self._chance(0.35)
            else self._links("related", 9)
        )
        return self._part(
            component,
            self._maybe(0.7, lambda: self._leaf("h2 h3 h4", self._wording("related")))
            + items,
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            if self._chance(0.5):
                return self._related("box")
            title = self._maybe(0.6, lambda: self._leaf("h2 h3 h4", self._prose(1, 3)))
            content = title + self._several(
                1, 2, lambda: f"<p>{self._prose(8, 60)}</p>"
            )
            return self._part("box", content) if self._chance(0.6) else content

        return self._part(
            "sidebar",
            self._several(1, 3, build_widget) + self._maybe(0.2, self._banner),
        )

    def _comments(self) -> str:
        has_author = self._chance(0.75)
        has_reply_link = self._chance(0.4)
        is_wrapped = self._chance(0.3)
        tag = self._random.choice(["p", "p", "div", "span"])
        is_list = self._chance(0.2)
        is_flat = self._chance(0.25)

        def build_comment() -> str:
            author = (
                self._leaf("b a span", self._prose(1, 2))
                + " "
                + self._wording("comment", 1)
            )
            text = self._several(1, 2, lambda: self._leaf(tag, self._prose()))
            reply_link = self._leaf("div p", self._link(self._wording("comment", 1)))
            text = self._part("box", text) if is_wrapped else text
            inner_html = (
                has_author * self._leaf("div p h4 span", author)
                + text
                + has_reply_link * reply_link
            )
            return (
                f"<li>{inner_html}</li>"
                if is_list
                else inner_html if is_flat else self._part("comment", inner_html)
            )

        title = self._maybe(
            0.75, lambda: self._leaf("h2 h3 h4", self._wording("comments"))
        )
        thread = self._leaf(
            "ol ul" if is_list else "span", self._several(1, 6, build_comment)
        )
        return self._part("comments", title + thread + self._maybe(0.3, self._form))

    def _footer(self, site_name: str) -> str:
        legal_text = f"{self._maybe(0.7, lambda: f'&copy; {site_name}')} {self._wording('footer', 30)}"
        about = self._maybe(0.25, lambda: f"<p>{self._prose(8, 50)}</p>")
        links = self._maybe(0.5, lambda: self._links("menu"))
        return self._part(
            "footer", about + links + self._leaf("p div span", legal_text)
        )

    def _paragraph_markup(self) -> str:
        templates = "<p>{}</p>", "<div>{}</div>", "<div><p>{}</p></div>", "{}<br><br>"
        return self._random.choices(templates, (12, 3, 3, 2))[0]

    def _paragraph(self, template: str) -> str:
        text = (
            self._prose(1, 8) if self._chance(0.12) else self._prose()
        ) + " &copy;" * self._chance(0.005)
        suffix = self._maybe(
            0.2, lambda: f" {self._link(self._prose(1, 6))} {self._prose(1, 30)}"
        )
        if self._chance(0.04):
            text = self._several(
                1,
                3,
                lambda: f"{self._prose(1, 3)} {self._link(self._prose(2, 8))}",
                " ",
            )
            suffix = "."
        return template.format(text + suffix)

    def _insert(self) -> str:
        """Generate a main content element other than a paragraph, such as a heading, list or table."""

        def build_row() -> str:
            return f"<tr>{self._several(2, 3, lambda: self._leaf('td td th', self._prose(1, 4)))}</tr>"

        builders = (
            lambda: self._leaf("h2 h2 h3 h4", self._prose(1, 8)),
            lambda: self._leaf(
                "ul ol", self._several(2, 5, lambda: f"<li>{self._prose(1, 25)}</li>")
            ),
            lambda: f"<blockquote>{self._leaf('p span', self._prose())}</blockquote>",
            lambda: f"<pre><code>{self._prose()}</code></pre>",
            lambda: f"<table>{self._leaf('tbody span', self._several(1, 3, build_row))}</table>",
            lambda: f"<figure><img><figcaption>{self._prose(3, 15)}</figcaption></figure>",
            lambda: f"<dl><dt>{self._prose(1, 3)}</dt><dd>{self._prose(3, 30)}</dd></dl>",
        )
        return self._random.choices(builders, (8, 4, 3, 2, 2, 1, 1))[0]()

    def _interruption(self) -> str:
        builders = (
            self._banner,
            self._related,
            self._form,
            lambda: self._part("share", self._links("share")),
        )
        return self._random.choices(builders, (4, 2, 1, 2))[0]()

    def _article(self, headline: str) -> str:
        template = self._paragraph_markup()
        insert_prob = self._random.choice([0, 0.15, 0.4])
        boilerplate_prob = self._random.choice([0, 0, 0.15])

        def build_passage() -> str:
            extras = self._maybe(insert_prob, self._insert) + self._maybe(
                boilerplate_prob, self._interruption
            )
            return self._paragraph(template) + extras

        def build_section() -> str:
            title = self._maybe(0.6, lambda: self._leaf("h2 h3", self._prose(1, 7)))
            text = self._part("body", title + self._several(1, 4, build_passage), 1)
            return text + self._maybe(boilerplate_prob, self._interruption)

        if self._chance(0.15):
            body = self._several(2, 4, build_section)
        else:
            body = self._several(1, self._random.choice([2, 6, 12, 24]), build_passage)
            body = self._part("body", body, 1) if self._chance(0.35) else body
        title = self._maybe(0.8, lambda: self._leaf("h1 h1 h1 h1 h2", headline))
        title += self._maybe(
            0.2,
            lambda: self._part(
                "byline", f"By {self._leaf('a span', self._prose(2, 2))} 2024"
            ),
        )
        title = self._part("heading", title, 1) if self._chance(0.2) else title
        footer = self._maybe(0.25, self._interruption) + self._maybe(
            0.2, self._comments
        )
        if self._chance(0.1):
            return f'<span {LABEL_ATTRIBUTE}="1">{title}{body}</span>{footer}'
        if self._chance(0.1):
            return self._part(
                "main", title + self._part("article", body + footer, 1), 1
            )
        return self._part("article", title + body + footer, 1)

    def _table_row(self, fragments: list[str]) -> str:
        """Build a table row with one cell per HTML fragment, often replacing the fragment's outer div with the cell."""

        def build_cell(fragment: str) -> str:
            div_match = (
                re.fullmatch(r"<div( [^>]*>.*)</div>", fragment)
                if self._chance(0.7)
                else None
            )
            return f"<td{div_match[1]}</td>" if div_match else f"<td>{fragment}</td>"

        return f"<tr>{''.join(map(build_cell, fragments))}</tr>"

    def page(self) -> str:
        """Generate a page in which ``LABEL_ATTRIBUTE`` labels each block as main content or boilerplate."""
        self._style = self._random.choice(["semantic", "named", "plain", "plain"])
        self._stock_share = self._random.choice([0, 0.6])
        # Permute the alphabet to simulate languages that are missing from the sample.
        char_map = str.maketrans(
            string.ascii_lowercase,
            "".join(self._random.sample(string.ascii_lowercase, 26)),
        )
        self._spelling = char_map if self._chance(0.4) else {}
        site_name = self._prose(1, 2)
        headline = self._prose(2, 12)
        header = self._maybe(0.7, lambda: self._header(site_name))
        top = [header, self._maybe(0.6, self._menu), self._maybe(0.5, self._banner)]
        trailing = [
            self._maybe(0.45, self._comments),
            self._maybe(0.35, self._interruption),
        ]
        for fragments in (top, trailing):
            self._random.shuffle(fragments)
        centre = (
            self._maybe(0.15, self._menu)
            + self._maybe(0.96, lambda: self._article(headline))
            + "".join(trailing)
        )
        columns = [self._part("main", centre) if self._chance(0.5) else centre]
        columns.insert(self._chance(0.7), self._maybe(0.55, self._sidebar))
        bottom = [
            self._maybe(0.9, lambda: self._footer(site_name)),
            self._maybe(0.2, self._banner),
        ]
        middle = (
            self._part("page", "".join(columns))
            if self._chance(0.4)
            else "".join(columns)
        )
        body = "".join([*top, middle, *bottom])
        if self._chance(0.12):
            rows = [
                *([fragment] for fragment in top),
                columns,
                *([fragment] for fragment in bottom),
            ]
            body = f"<table>{''.join(map(self._table_row, rows))}</table>"
        elif self._chance(0.06):
            template = self._paragraph_markup()
            heading = self._maybe(0.4, lambda: f"<h1>{headline}</h1>")
            body = heading + self._several(1, 4, lambda: self._paragraph(template))
        elif self._chance(0.05):
            body = self._article(headline)
        elif self._chance(0.3):
            body = (
                f"<form>{body}</form>"
                if self._chance(0.1)
                else self._part("page", body)
            )
        title = self._random.choice(
            [
                headline,
                headline,
                f"{headline} | {site_name}",
                site_name,
                self._prose(2, 8),
                "",
            ]
        )
        return f"<html><head><title>{title}</title></head><body>{body}</body></html>"
