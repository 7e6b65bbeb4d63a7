"""Synthetic texts and DataFrames for the corpus tests."""

import random

from tillhouse.sources.lookups import create_lookup_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka lo mi na ti ru so he pa vu".split(),
    "bb": "sch ung ein ver keit ach tz ö ber lich".split(),
    "cc": "eau que é ment oi tre aux ç elle on".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t  \r\n",
    "a",
    "it's  they'LL   we've\n\n  x  y z\u0085w\x1cv",
    "Café İstanbul ΟΔΟΣ ﬁn 😀👍🏽 日本語のテキスト ١٢٣ 12345.678",
    "<|endoftext|> <|startoftext|>x<|endoftext|",
    "nul\x00inside\x00\x00",
]


def words(num_words, seed, language="aa"):
    rng = random.Random(f"{language} {seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def make_text(num_words, seed, language="aa"):
    return " ".join(words(num_words, seed, language))


def make_mixed_text(num_fragments, seed):
    """Concatenate randomly sampled words and edge-case strings."""
    rng = random.Random(seed)
    fragments = [
        *EDGE_CASE_TEXTS[1:],
        *(f" {word}" for word in words(30, seed, "cc")),
        "'",
        "s",
        "!!",
    ]
    return "".join(rng.choices(fragments, k=num_fragments))


def make_text_df(spark, texts, ids=None):
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return create_lookup_table(spark, rows, "doc_id long, text string")


def collect_by_id(df, id_column="doc_id"):
    return {row[id_column]: row for row in df.collect()}
