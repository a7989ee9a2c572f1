"""Small test corpora. All texts are synthetic, including the corrupted ones."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two\twords\n",
    "1234 5678 !!! ???",
    "ÄÖÜ İstanbul ﬁne\xa0print \u2003 語彙 😀 é \x00 \x1f \u0085",
    "<|endoftext|> <s> ▁ ▁▁x  it's   they'll\n\n\n",
    "again " * 300,
    "x" * 5_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng, n_words, alphabet="abcdefghijklmnop"):
    """Generate space-separated random words, nearly all distinct."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def generate_sentences(rng, n_words):
    """Generate lines of random words, with stop words added to resemble natural prose."""
    lines = (
        f"The {generate_words(rng, 4)} and {generate_words(rng, 4)}."
        for _ in range(n_words // 10)
    )
    return "\n".join(lines)


def make_edge_case_documents(first_id=10_000):
    long_text = generate_words(random.Random(0), 30_000)
    return list(enumerate([*EDGE_CASE_TEXTS, long_text], start=first_id))


def make_dataframe(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def collect_by_id(df, *columns):
    """Collect ``columns`` into a dict keyed by ``doc_id``: scalars for one column, otherwise tuples."""
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
