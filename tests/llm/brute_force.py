"""Brute-force reference implementations of the operators. A corpus is ``{doc_id: text}``."""

import base64
import os
import re
from itertools import combinations, groupby
from pathlib import Path

from tiktoken import Encoding
from xxhash import xxh64_intdigest

from chandlery.llm.bpe import RANK_FILE, SPLIT_PATTERN


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_runs(flags):
    runs, offset = [], 0
    for flag, group in groupby(flags):
        length = len(list(group))
        if flag:
            runs.append((offset, offset + length))
        offset += length
    return runs


def deduplicate_bytes(texts, width):
    """Return each document's byte length, removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        text = (texts[doc_id] or "").encode()
        removed_mask = [False] * len(text)
        for start in range(len(text) - width + 1):
            if text[start : start + width] in seen:
                removed_mask[start : start + width] = [True] * width
            seen.add(text[start : start + width])
        deduped_bytes = bytes(
            byte for byte, removed in zip(text, removed_mask) if not removed
        )
        result[doc_id] = len(text), find_runs(removed_mask), deduped_bytes
    return result


def deduplicate_words(texts, width):
    """Return each document's word count, removed word count, removed spans and remaining text."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed_mask = [False] * len(words)
        for start, window in enumerate(windows):
            if window in seen:
                removed_mask[start : start + width] = [True] * width
        seen.update(windows)
        deduped_text = " ".join(
            word for word, removed in zip(words, removed_mask) if not removed
        )
        result[doc_id] = (
            len(words),
            sum(removed_mask),
            find_runs(removed_mask),
            deduped_text,
        )
    return result


def simhash(text, shingle_size=3):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_size]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_near_duplicate_groups(texts, max_distance=2):
    """Return each document's unsigned fingerprint and the minimum ID in its connected component."""
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    component_ids = {
        fingerprint: doc_id
        for doc_id, fingerprint in sorted(fingerprints.items(), reverse=True)
    }
    edges = find_near_duplicate_pairs(component_ids, max_distance)
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return {
        doc_id: (fingerprint, component_ids[fingerprint])
        for doc_id, fingerprint in fingerprints.items()
    }


def whole_text_encoder(rank_file=RANK_FILE):
    lines = Path(os.environ["TOKENIZER_DIR"], rank_file).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = Encoding(
        rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary
