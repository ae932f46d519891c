"""Helpers for building small test corpora. All text is synthetic, made from random syllables."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_dataframe

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}
COMMON_WORDS = {
    "en": "the of and to a in is it".split(),
    "de": "der die und zu das im".split(),
}
SYLLABLES = "ka lo mi ne su ra te vö qui bar dol fen".split()


def generate_text(seed, n_words, lang="en"):
    """Generate deterministic text in which about 40% of the words are stop words of ``lang``."""
    rng = random.Random(f"{seed}")

    def random_word():
        if rng.random() < 0.4:
            return rng.choice(COMMON_WORDS[lang])
        return "".join(rng.choices(SYLLABLES, k=4)) + rng.choice([""] * 8 + [".", ","])

    return " ".join(random_word() for _ in range(n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "One",
    "oNE",
    "two words",
    "a b c d",
    "ÄB äb Äb İ ẞ K k",
    "no break em\x1cfs\x85nel",
    "nul\x00inside 😀 and, signs: #*$%&|<> here_too",
    "same line\nsame line\r\n same line\n\n\nsame line",
    "x" * 70_000,
    "la " * 3_000,
    "\n".join(generate_text(line, 9) for line in range(20_000)),
]


def split_on_whitespace(text, lower=False):
    encoded = (text or "").encode()
    return re.findall(
        r"[^\x20\x09-\x0D]+", (encoded.lower() if lower else encoded).decode()
    )


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def documents(spark, texts):
    """Build a documents DataFrame from texts or row dicts. ``doc_id`` defaults to the index."""
    rows = [
        {
            "doc_id": doc_id,
            "lang": "en",
            **(text if isinstance(text, dict) else {"text": text}),
        }
        for doc_id, text in enumerate(texts)
    ]
    return make_dataframe(spark, rows, TABLES["documents"]).coalesce(3)


def collect_results(df, column):
    """Collect an operator's result column into a list ordered by ``doc_id``, nulls last."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=_id_sort_key)
    ]


def _id_sort_key(row):
    return row[0] is None, row[0]


def write_corpus(corpus_dir, **tables):
    Path(corpus_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            f"{corpus_dir}/{name}.parquet",
        )
    return str(corpus_dir)
