"""Helpers for building small test corpora. All text is synthetic."""

import random

from tests.helpers import make_df

SYLLABLES = {
    "qaa": "ta ri mo ken lu sa vo ni",
    "qab": "zhü äk öp ßel gre schw iu pf",
    "qac": "ба ре мо ку ли да ны зо",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "1234 !!!",
    "\x00\x01 \x1c\x85\u00a0\u2028\u3000",
    "日本語のテキスト、句読点。",
    "e\u0301 İ ẞ 👩\u200d👩\u200d👧 \U00010400",
    "a" * 3000,
    "ab " * 900,
    "\n" * 300,
]


def generate_text(seed, n_words, language="qaa"):
    """Generate ``n_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, texts, n_partitions=3):
    """Build a DataFrame from a list of texts (IDs are list indices) or an ID-to-text dict."""
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    random.Random(0).shuffle(rows)
    return make_df(spark, "doc_id long, text string", rows).repartition(
        n_partitions, "doc_id"
    )


def collect_by_doc_id(df):
    """Collect ``df`` into a dict of rows keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}
