"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from chandlery.storage.table import create_small_df
from tests.compare import data_folder

# Names that operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = (
    "count start end rank row keep_id kept fingerprint component_id node score unwanted_id"
    " n_bytes offset item_id token_ids _place a.b"
).split()


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def generate_overlapping_texts(seed, num_docs, symbols, separator=""):
    """Generate texts that mix random symbols with random slices of previously generated text."""
    rng = random.Random(seed)
    history = [symbols[0]]
    texts = {}
    for doc_id in rng.sample(range(-num_docs, num_docs), num_docs):
        doc_start = len(history)
        for _ in range(rng.randrange(6)):
            slice_start = rng.randrange(len(history))
            history += history[slice_start : slice_start + rng.randrange(400)]
            history += rng.choices(symbols, k=rng.choice([0, 1, 30, 150]))
        texts[doc_id] = separator.join(history[doc_start:])
    return texts


def documents(spark, texts):
    rows = texts.items() if isinstance(texts, dict) else texts
    return create_small_df(spark, list(rows), "doc_id long, text string").repartition(3)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("own") for name in CONFLICTING_COLUMNS})


def load_texts(scale, table="documents"):
    ids, texts, *_ = pq.read_table(f"{data_folder(scale)}/{table}.parquet").columns
    return dict(zip(ids.to_pylist(), texts.to_pylist()))


LONG_TEXT = generate_text("long", 40_000)
EDGE_CASE_TEXTS = {
    -5: generate_text(1, 120),
    0: None,
    1: "",
    2: " \t\r\n\x0b\x0c",
    3: "Tiny",
    4: "tINY\n",
    5: generate_text(1, 120),
    6: "é€😀 " * 80,
    7: "\x00" * 300,
    8: "again " * 200,
    9: "again\t" * 90,
    10: LONG_TEXT,
    11: f"Lead {LONG_TEXT[70_000:140_000]} tail",
    2**62: LONG_TEXT,
}


def make_edge_case_documents(spark):
    """Build a DataFrame of ``EDGE_CASE_TEXTS`` with conflicting column names.

    Includes extra rows with null or duplicate IDs, which must not affect results.
    """
    extra_rows = [
        (None, EDGE_CASE_TEXTS[5]),
        (None, None),
        (5, EDGE_CASE_TEXTS[5]),
        (3, "Lesser"),
        (8, None),
    ]
    return with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS.items(), *extra_rows])
    )
