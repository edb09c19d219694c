import random
import re
from collections import Counter
from functools import cache

import pytest

from chandlery.llm.decontamination import (
    MatchConfig,
    Shingler,
    drop_contaminated,
    find_leaks,
)
from chandlery.storage.table import create_small_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)

SHINGLER = Shingler(5)


def benchmark(spark, items):
    return create_small_df(spark, list(items), "item_id long, text string")


def shingles(text):
    words = re.findall(r"\w+", text.casefold())
    return [" ".join(words[start : start + 5]) for start in range(len(words) - 4)]


@cache
def hash_of(shingle):
    return SHINGLER.hashed(shingle.encode()).hashes.item()


def fingerprint(text_shingles):
    weighted_hashes = [(hash_of(shingle), len(shingle)) for shingle in text_shingles]
    return [
        sum(
            weight if value >> bit & 1 else -weight for value, weight in weighted_hashes
        )
        > 0
        for bit in range(64)
    ]


def total_shingle_length(counts):
    return sum(len(shingle) * count for shingle, count in counts.items())


def find_best_window(text, item, radius):
    """Find the best-matching window by brute force, without an index."""
    doc_shingles = shingles(text)
    item_shingles = shingles(item)
    matches = []
    for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1):
        window = doc_shingles[start : start + len(item_shingles)]
        window_counts = Counter(window)
        item_counts = Counter(item_shingles)
        if (
            similarity := total_shingle_length(window_counts & item_counts)
            / total_shingle_length(window_counts | item_counts)
        ) >= 0.8:
            distance = sum(
                a != b for a, b in zip(fingerprint(window), fingerprint(item_shingles))
            )
            matches += [(start, len(window) + 4, distance, similarity)] * (
                distance <= radius
            )
    return max(matches, key=lambda match: match[-1], default=None)


@pytest.mark.parametrize(
    ("radius", "block_bytes"), [(15, 10**6), (15, 1500), (7, 10**6)]
)
def test_leaks_match_brute_force(spark, radius, block_bytes):
    rng = random.Random(radius)
    items = {
        n: generate_text(f"item {n}", rng.choice([5, 20, 21, 90, 300]))
        for n in range(8)
    }
    texts = {}
    for doc_id in range(60):
        words = rng.choice(items).split()[rng.choice([0, 0, 2]) :]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "edited"
        padding = [
            generate_text(side * doc_id, rng.choice([0, 3, 250])) for side in (1, -1)
        ]
        texts[doc_id] = " ".join([padding[0], *words, padding[1]])
    expected = [
        (doc_id, item_id, *window)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if (window := find_best_window(text, item, radius))
    ]
    assert any(0 < distance for *_, distance, _ in expected)
    input_dfs = documents(spark, texts), benchmark(spark, items.items())
    assert_rows_equal(
        find_leaks(*input_dfs, MatchConfig(radius=radius), block_bytes), expected
    )


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    # A synthetic benchmark question.
    item = "Où est la gare la plus proche?"
    docs_df = documents(
        spark, {1: "Q: OÙ | EST\nla “gare”, la plus proche", 2: "où est la gare"}
    )
    assert_rows_equal(
        find_leaks(docs_df, benchmark(spark, [(7, item)])), [(1, 7, 1, 7, 0, 1.0)]
    )


def test_finds_best_match_among_repeated_passages(spark):
    item = generate_text("item", 60)
    edited = f"edited {item.partition(' ')[2]} "
    texts = {1: edited * 50, 2: f"{edited * 50}{item} {item}"}
    expected = [
        (doc_id, 7, *find_best_window(text, item, 15)) for doc_id, text in texts.items()
    ]
    assert [start for _, _, start, *_ in expected] == [0, 3000]
    assert_rows_equal(
        find_leaks(documents(spark, texts), benchmark(spark, [(7, item)])), expected
    )


def test_edge_case_rows(spark):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, EDGE_CASE_TEXTS[5]),
        (2, None),
        (3, ""),
        (4, "tiny"),
    ]
    docs_df = make_edge_case_documents(spark)
    items = benchmark(spark, [*items, (5, "again " * 8)])
    expected_leaks = [
        (10, 1, 39_970),
        (2**62, 1, 39_970),
        (-5, None, 0),
        (5, None, 0),
        (8, 5, 0),
        (9, 5, 0),
    ]
    assert_rows_equal(
        find_leaks(docs_df, items).select("doc_id", "item_id", "start_word"),
        expected_leaks,
    )
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [0, 1, 2, 3, 4, 6, 7, 11]


def test_empty_input(spark):
    assert_rows_equal(
        find_leaks(documents(spark, {}), benchmark(spark, [(1, generate_text(1, 9))])),
        [],
    )
    assert_rows_equal(
        find_leaks(documents(spark, {1: generate_text(1, 9)}), benchmark(spark, [])), []
    )
