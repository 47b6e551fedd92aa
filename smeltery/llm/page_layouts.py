"""Generate synthetic training pages for the default extractor, with common site layouts and known main text.

Words are random because the extractor relies on structure rather than language. Pages vary in their markup hints:
some use semantic tags, some use descriptive class names, and some use neither.
"""

import random
import string

# Semantic tags and class names commonly used for each page component.
_PARTS = {
    "article": (
        "article article main",
        "article post entry story content main-content post-body blog-post",
    ),
    "body": ("section div", "entry-content article-body prose text story-body"),
    "headline": ("header", "entry-header post-head article-header"),
    "masthead": ("header", "header site-header masthead topbar banner"),
    "menu": ("nav", "nav menu main-nav breadcrumbs pagination top-menu"),
    "advert": (
        "aside div",
        "ad advert ad-slot sponsored promo sponsored-content text-ad",
    ),
    "notice": ("dialog div", "cookie-notice consent alert modal disclaimer banner"),
    "sidebar": ("aside", "sidebar rail widget related-posts recommended trending"),
    "extra": ("footer aside", "share social-links tags post-meta byline"),
    "form": ("form", "newsletter subscribe search login comment-form"),
    "comments": ("section", "comments discussion responses comment-list reviews"),
    "comment": ("article li", "comment reply comment-body item"),
    "footer": ("footer", "footer site-footer copyright legal bottom"),
    "wrapper": (
        "div",
        "page wrapper container row site-content layout has-sidebar content-area main",
    ),
}


class _SyntheticPageBuilder:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.main_blocks = []
        self.semantic, self.named = self.random.choice(
            [(1, 1), (1, 0.3), (0.9, 0.8), (0, 1), (0.3, 0.8), (0, 0)]
        )
        self.wordiness = self.random.choice([4, 12, 30, 50, 90])

    def maybe(self, prob: float) -> bool:
        return self.random.random() < prob

    def some(self, build, min_count: int, max_count: int) -> str:
        return "".join(
            build() for _ in range(self.random.randint(min_count, max_count))
        )

    def any_of(self, *choices) -> str:
        return "".join(build() for prob, build in choices if self.maybe(prob))

    def words(self, avg_words: float) -> str:
        lengths = self.random.choices(
            range(2, 10), k=int(avg_words * self.random.lognormvariate(-0.3, 0.8)) + 1
        )
        return " ".join(
            "".join(self.random.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )

    def part(self, kind: str, inner_html: str, recognisable: bool = False) -> str:
        semantic_tag, class_name = (
            self.random.choice(choices.split()) for choices in _PARTS[kind]
        )
        tag = semantic_tag if self.maybe(self.semantic) else "div"
        use_class_name = (
            self.maybe(self.named) or recognisable and tag in ("div", "section")
        )
        return f'<{tag} class="{class_name if use_class_name else "x1"}">{inner_html}</{tag}>'

    def link(self, avg_words: float = 1.5) -> str:
        return f'<a href="/">{self.words(avg_words)}</a> '

    def links(self, avg_words: float = 1.5) -> str:
        if self.maybe(0.3):
            return self.some(lambda: self.link(avg_words), 2, 7)
        return f"<ul>{self.some(lambda: f'<li>{self.link(avg_words)}</li>', 1, 6)}</ul>"

    def blurb(self, avg_words: float) -> str:
        text = self.words(avg_words) + self.any_of((0.25, lambda: f" {self.link()}"))
        return f"<p>{text}</p>" if self.maybe(0.5) else text

    def heading(self) -> str:
        return f"<h3>{self.words(2)}</h3>"

    def menu(self) -> str:
        return self.part("menu", self.links())

    def masthead(self) -> str:
        template = self.random.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"])
        site_name = template.format(self.link() if self.maybe(0.6) else self.words(2))
        return self.part(
            "masthead",
            site_name + self.any_of((0.4, lambda: self.blurb(7)), (0.7, self.menu)),
        )

    def advert(self) -> str:
        return self.part(
            "advert", self.some(lambda: self.blurb(14), 1, 2), recognisable=True
        )

    def notice(self) -> str:
        return self.part(
            "notice",
            self.blurb(25) + "<button>x</button>" * self.maybe(0.6),
            self.maybe(0.8),
        )

    def form(self) -> str:
        return self.part(
            "form",
            self.any_of((0.4, self.heading))
            + self.blurb(12)
            + "<input><button>x</button>",
        )

    def extra(self) -> str:
        return (
            self.part("extra", self.links())
            if self.maybe(0.6)
            else self.part("extra", self.blurb(5), True)
        )

    def sidebar(self) -> str:
        def build_widget() -> str:
            inner_html = self.any_of(
                (0.7, self.heading),
                (0.5, lambda: self.blurb(30)),
                (0.7, lambda: self.links(5)),
            )
            templates = [
                "{}",
                "<div>{}</div>",
                '<div class="text">{}</div>',
                "<article>{}</article>",
            ]
            return self.random.choice(templates).format(inner_html)

        return self.part("sidebar", self.some(build_widget, 1, 3), self.maybe(0.5))

    def comments(self) -> str:
        def build_comment() -> str:
            author = (
                f"<div>{self.link() if self.maybe(0.5) else ''}{self.words(2)}</div>"
                * self.maybe(0.8)
            )
            body = self.some(lambda: self.blurb(30), 1, 2)
            return self.part("comment", author + body + self.any_of((0.3, self.link)))

        return self.part(
            "comments",
            self.any_of((0.7, self.heading)) + self.some(build_comment, 1, 7),
            self.maybe(0.7),
        )

    def footer(self) -> str:
        return self.part(
            "footer",
            self.any_of((0.5, self.links)) + self.some(lambda: self.blurb(12), 1, 2),
        )

    def main(self, tag: str, avg_words: float) -> str:
        segments = [self.words(avg_words)] + (
            [self.words(2), self.words(avg_words / 4)] if self.maybe(0.15) else []
        )
        self.main_blocks.append(" ".join(segments))
        segments[1:2] = [f'<a href="/">{link_text}</a>' for link_text in segments[1:2]]
        return (
            f"<{tag}>{' '.join(segments)}</{tag}>"
            if tag
            else f"{' '.join(segments)}<br>"
        )

    def passage(self, tag: str, prob_scale: float) -> str:
        def build_row() -> str:
            return f"<tr>{self.some(lambda: self.main('td', 2), 2, 3)}</tr>"

        optional_blocks = (
            (0.15, lambda: self.main("h2", 4)),
            (0.08, lambda: f"<ul>{self.some(lambda: self.main('li', 7), 2, 5)}</ul>"),
            (0.06, lambda: f"<blockquote>{self.main('p', 20)}</blockquote>"),
            (0.04, lambda: f"<table>{self.some(build_row, 1, 3)}</table>"),
            (0.04, lambda: f"<figure><img>{self.main('figcaption', 8)}</figure>"),
            (0.08, self.advert),
            (0.03, self.form),
            (0.03, lambda: self.part("sidebar", self.heading() + self.links(5))),
        )
        return self.main(tag, self.wordiness) + self.any_of(
            *((prob_scale * prob, build) for prob, build in optional_blocks)
        )

    def article(self) -> str:
        title = self.any_of(
            (0.9, lambda: self.main("h1" if self.maybe(0.85) else "h2", 7))
        )
        if self.maybe(0.25):
            title = self.part("headline", title + self.any_of((0.5, self.extra)))
        tag = self.random.choice(["p"] * 8 + ["div", ""])
        prob_scale = self.random.choice([0, 1, 2])

        def build_section() -> str:
            return self.some(
                lambda: self.passage(tag, prob_scale),
                1,
                self.random.choice([1, 3, 8, 25]),
            )

        body = (
            self.some(lambda: self.part("body", build_section()), 1, 2)
            if self.maybe(0.4)
            else build_section()
        )
        body += self.any_of((0.3, self.extra), (0.12, self.comments))
        return (
            title + self.part("article", body)
            if self.maybe(0.12)
            else self.part("article", title + body)
        )

    def page(self) -> str:
        boilerplate_scale = self.random.choice([0, 0.4, 1, 1, 1.3])

        def build_boilerplate(*choices) -> str:
            return self.any_of(
                *((boilerplate_scale * prob, build) for prob, build in choices)
            )

        content = self.article() + build_boilerplate(
            (0.2, self.advert), (0.5, self.comments), (0.2, self.form)
        )
        for _ in range(self.random.randint(0, 3)):
            content = (
                f"<main>{content}</main>"
                if self.maybe(0.3 * self.semantic)
                else self.part("wrapper", content)
            )
        columns = [
            build_boilerplate((0.2, self.sidebar)),
            content,
            build_boilerplate((0.5, self.sidebar)),
        ]
        content = (
            "<table><tr><td>{}<td>{}<td>{}</table>".format(*columns)
            if self.maybe(0.08)
            else "".join(columns)
        )
        header = build_boilerplate(
            (0.3, self.notice),
            (0.7, self.masthead),
            (0.6, self.menu),
            (0.4, self.advert),
        )
        page = (
            header
            + content
            + build_boilerplate(
                (0.2, self.form), (0.9, self.footer), (0.2, self.notice)
            )
        )
        for _ in range(self.random.choice([0, 0, 1, 2, 6])):
            page = (
                f"<form>{page}</form>"
                if self.maybe(0.04)
                else self.part("wrapper", page)
            )
        return f"<html><body>{page}</body></html>" if self.maybe(0.9) else page


def composed_page(seed: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and main text. The output is deterministic for a given seed."""
    builder = _SyntheticPageBuilder(seed)
    return builder.page(), "\n".join(builder.main_blocks)
