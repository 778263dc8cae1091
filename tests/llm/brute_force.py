"""Brute-force reference implementations of the operators, written for clarity rather than scale."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import combinations

import xxhash

Texts = Mapping[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def positions_to_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open spans."""
    covered = set(positions)
    starts, ends = (
        sorted(pos for pos in covered if pos + step not in covered) for step in (-1, 1)
    )
    return [(start, end + 1) for start, end in zip(starts, ends)]


def find_duplicate_word_positions(
    texts: Texts, window: int = 20
) -> dict[int, set[int]]:
    seen, duplicates = set(), {}
    for doc_id in sorted(texts):
        tokens, duplicates[doc_id] = words(texts[doc_id]), set()
        for start in range(len(tokens) - window + 1):
            if (ngram := tuple(tokens[start : start + window])) in seen:
                duplicates[doc_id].update(range(start, start + window))
            seen.add(ngram)
    return duplicates


def remove_duplicate_spans(texts: Texts, window: int = 20) -> dict[int, list[str]]:
    return {
        doc_id: [
            word
            for pos, word in enumerate(words(texts[doc_id]))
            if pos not in duplicates
        ]
        for doc_id, duplicates in find_duplicate_word_positions(texts, window).items()
    }


def find_duplicate_byte_positions(
    texts: Texts, length: int = 200
) -> dict[int, set[int]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    ngrams = {
        doc_id: [raw[pos : pos + length] for pos in range(len(raw) - length + 1)]
        for doc_id, raw in encoded.items()
    }
    counts = Counter(ngram for doc_ngrams in ngrams.values() for ngram in doc_ngrams)
    starts = {
        doc_id: positions_to_spans(
            pos for pos, s in enumerate(doc_ngrams) if counts[s] > 1
        )
        for doc_id, doc_ngrams in ngrams.items()
    }
    return {
        doc_id: {
            pos for start, stop in spans for pos in range(start, stop + length - 1)
        }
        for doc_id, spans in starts.items()
    }


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(1, len(tokens) - shingle_size + 1) if tokens else 0)
    hashes = [
        xxhash.xxh64(
            " ".join(tokens[pos : pos + shingle_size]).encode(), seed=42
        ).intdigest()
        for pos in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def cluster_near_duplicates(
    fingerprints: Mapping[int, int], max_distance: int = 4
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )
    return components(fingerprints, edges)


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
