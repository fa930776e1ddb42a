"""Synthetic labelled HTML pages in common layouts, for use when no labelled training data is available."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import DataFrame, SparkSession

from orderloom.runtime.scratch import create_local_df

# Only {headline}, {note} and {story} belong to the main text.
_PAGE_TEMPLATES = (
    "<header><h1>{label}</h1>{menu}</header><div>{passage}</div><nav>{menu}</nav><main><article>{headline}{note}"
    "<aside>{passage}</aside>{note}{teasers}<footer>{label}</footer><section id=comments>{thread}</section></article>"
    "<div>{passage}</div></main><form>{blurb}</form><footer>{passage}</footer>",
    "<div id=header>{label}{menu}</div><div class=cookie-notice>{passage}</div><div class=post>{headline}"
    "<div class=ad>{passage}</div>{note}</div><div>{thread}</div><div class=sidebar>{passage}{teasers}</div>{label}",
    "<div>{label}{menu}</div><div>{blurb}</div><div>{headline}{story}<div class=ad>{passage}</div></div>"
    "<div>{label}{teasers}</div><div>{remarks}</div><div class=comments>{thread}</div><div>{menu}{blurb}</div>",
    "{label}{menu}{headline}{story}{teasers}{label}{menu}<p class=footer>{passage}",
    "<article>{note}</article><div>{passage}</div>",
    "{menu}<main>{note}{teasers}{note}</main>",
    "{menu}<div>{story}</div>{label}",
    "{menu}{headline}{story}{menu}{label}",
    "{headline}{story}",
)


class _PageGenerator:
    """Fills template placeholders with dummy text of realistic length. Each block's text is unique."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._numbers = itertools.count()
        self.main_blocks: list[str] = []

    def __getitem__(self, placeholder: str) -> str:
        return getattr(self, f"_{placeholder}")()

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self._numbers)}"
            for _ in range(self._random.randint(min_words, max_words))
        )

    def _several(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _links(self, min_words: int, max_words: int) -> str:
        items = "".join(
            f"<li><a href=/>{self._words(min_words, max_words)}</a>"
            for _ in self._several(3, 6)
        )
        return f"<ul>{items}</ul>"

    def _menu(self) -> str:
        return self._links(1, 3)

    def _teasers(self) -> str:
        return self._links(2, 14)

    def _label(self) -> str:
        return self._words(1, 8)

    def _blurb(self) -> str:
        return self._words(3, 45)

    def _passage(self) -> str:
        return self._words(*self._random.choice([(1, 8), (8, 40), (30, 90), (60, 200)]))

    def _thread(self) -> str:
        return "".join(f"<p>{self._passage()}</p>" for _ in self._several(0, 6))

    def _remarks(self) -> str:
        return "".join(
            f"<div>{self._words(1, 3)}<p>{self._words(3, 60)}</p></div>"
            for _ in self._several(0, 3)
        )

    def _headline(self) -> str:
        self.main_blocks.append(self._words(1, 14))
        return f"<h1>{self.main_blocks[-1]}</h1>"

    def _note(self) -> str:
        return "".join(self._paragraph() for _ in self._several(1, 5))

    def _story(self) -> str:
        return "".join(self._paragraph() for _ in self._several(4, 12))

    def _paragraph(self) -> str:
        self.main_blocks.append(self._passage())
        words = self.main_blocks[-1].split()
        n_link_words = self._random.choice([0, 0, 0, 1, 3, 6])
        return f"<p><a href=/>{' '.join(words[:n_link_words])}</a> {' '.join(words[n_link_words:])}</p>"


def example_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of one synthetic page."""
    generator = _PageGenerator(seed)
    return (
        f"<body>{_PAGE_TEMPLATES[seed % len(_PAGE_TEMPLATES)].format_map(generator)}</body>",
        "\n".join(generator.main_blocks),
    )


def generate_example_pages(spark: SparkSession, count: int = 270) -> DataFrame:
    """Return a DataFrame of synthetic pages with ``html`` and ``main_text`` columns."""
    return create_local_df(
        spark, map(example_page, range(count)), "html string, main_text string"
    )
