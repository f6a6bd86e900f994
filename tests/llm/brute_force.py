"""Brute-force, single-machine reference implementations of the operators."""

import hashlib
import re
import string
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(tokens: list, size: int) -> list[tuple]:
    return [tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)]


def quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = ngrams(tokens, 3)
    counts = Counter(trigrams)
    repeat_starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    tokens = split_words((text or "").translate(_ASCII_LOWER))
    return set(ngrams(tokens, min(size, len(tokens)))) if tokens else set()


def jaccard_components(
    rows: list[tuple], size: int = 5, threshold_percent: int = 75
) -> list[tuple]:
    """Return the id, shingle count and connected component id for each (id, text) row."""
    shingle_sets = [shingles(text, size) for _, text in rows]
    inverted_index = defaultdict(list)
    for index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(index)
    overlap_counts = Counter()
    for postings, count in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(postings, 2):
            overlap_counts[pair] += count

    components = [{index} for index in range(len(rows))]
    for (a, b), overlap in overlap_counts.items():
        if (
            100 * overlap
            >= threshold_percent
            * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and b not in components[a]
        ):
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged

    def get_min_id(component: set[int]) -> int | None:
        return min(
            (rows[index][0] for index in component if rows[index][0] is not None),
            default=None,
        )

    return [
        (row[0], len(shingle_set), get_min_id(component))
        for row, shingle_set, component in zip(rows, shingle_sets, components)
    ]


def repeated_spans(
    texts: list[str | None], size: int
) -> list[tuple[list[tuple], bytes]]:
    """Return the repeated byte spans of each text and the bytes left after removing them."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + size])
        for data in encoded
        for i in range(len(data) - size + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = np.zeros(len(data), bool)
        for i in range(len(data) - size + 1):
            if counts[hash(data[i : i + size])] > 1:
                duplicate_mask[i : i + size] = True
        boundaries = np.flatnonzero(
            np.diff(np.r_[False, duplicate_mask, False])
        ).tolist()
        remaining_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results.append((list(zip(boundaries[::2], boundaries[1::2])), remaining_bytes))
    return results


def contamination(
    texts: list[str | None], benchmark_items: list[tuple], size: int = 13
) -> list[tuple]:
    """Return each text's word count, matched word count, sorted item ids and contamination flag."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if tokens := tokenize(text):
            for ngram in ngrams(tokens, min(size, len(tokens))):
                item_ids_by_ngram[ngram].add(item_id)

    results = []
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for tokens in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in ngram_lengths:
            for i, ngram in enumerate(ngrams(tokens, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(i, i + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(tokens)
        results.append(
            (
                len(tokens),
                len(matched_positions),
                sorted(matched_ids - {None}),
                is_contaminated,
            )
        )
    return results


def token_stream(
    rows: list[tuple], tokenizer_path: str, eos_token_id: int
) -> list[tuple]:
    """Return the id, offset, token count and packed token ids of each (id, text) row, in input order."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    results = []
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_token_id,
        ]
        results.append(
            (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        offset += len(token_ids)
    return results


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def with_checksums(rows: list[tuple]) -> list[tuple]:
    return [(*row[:-1], zlib.crc32(row[-1])) for row in rows]
