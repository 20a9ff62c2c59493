"""Brute-force reference implementations of the corpus operators in pure Python."""

import hashlib
import re
import string
from collections import defaultdict
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def word_ngrams(words: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    """Return all word n-grams. A non-empty input shorter than ``ngram_size`` yields a single n-gram."""
    return [
        tuple(words[start : start + ngram_size])
        for start in range(max(len(words) - ngram_size + 1, bool(words)))
    ]


def similar_pairs(sets: dict, threshold_pct: int = 80) -> list[tuple]:
    return [
        (a, b)
        for (a, left), (b, right) in combinations(sorted(sets.items()), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


def jaccard_components(
    texts: dict, threshold_pct: int = 80, ngram_size: int = 5
) -> dict:
    """Map each document ID to its distinct n-gram count and connected component ID."""
    ngram_sets = {
        doc_id: set(word_ngrams(spaced_words(text), ngram_size))
        for doc_id, text in texts.items()
    }
    component_ids = components(ngram_sets, similar_pairs(ngram_sets, threshold_pct))
    return {
        doc_id: (len(ngram_sets[doc_id]), component_ids[doc_id])
        for doc_id in ngram_sets
    }


def contamination(texts: dict, items: list[tuple], ngram_size: int = 10) -> dict:
    """Map each document ID to (word count, matched word count, matched item count, item ID digest, contaminated)."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in word_ngrams(terms(text), ngram_size):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    report = {}
    for doc_id, text in texts.items():
        words = terms(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        report[doc_id] = (
            len(words),
            len(hit_positions),
            len(matched_ids),
            digest,
            bool(hit_positions),
        )
    return report


def proximity_matches(
    words: list[str], phrase: tuple[str, ...], slop: int
) -> set[tuple[int, int]]:
    """Return the shortest in-order (start, end) match at each start position, allowing up to ``slop`` extra words."""
    ends = {}
    for start in range(len(words)):
        candidate_positions = range(
            start + 1, min(start + len(phrase) + slop, len(words))
        )
        for positions in combinations(candidate_positions, len(phrase) - 1):
            if tuple(words[pos] for pos in (start, *positions)) == phrase:
                ends[start] = min(
                    ends.get(start, len(words)), max((start, *positions)) + 1
                )
    return set(ends.items())


def words_after_substring_dedup(texts: dict, min_words: int = 51) -> dict:
    """Return each document's words after removing duplicate passages and near-duplicate paragraphs.

    Text counts as a duplicate only if it also occurs in a document with a smaller ID.
    """
    words = {doc_id: spaced_words(text) for doc_id, text in texts.items()}
    removed = defaultdict(set)
    first_doc_by_ngram = {}
    paragraphs = {}
    for doc_id in sorted(texts):
        for start in range(len(words[doc_id]) - min_words + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[doc_id][start : start + min_words]), doc_id
                )
                < doc_id
            ):
                removed[doc_id].update(range(start, start + min_words))
        start = 0
        for line in map(spaced_words, (texts[doc_id] or "").split("\n")):
            if len(line) >= min_words:
                paragraphs[doc_id, start, start + len(line)] = set(word_ngrams(line, 5))
            start += len(line)
    for (doc_id, start, end), canonical in components(
        paragraphs, similar_pairs(paragraphs)
    ).items():
        if canonical[0] < doc_id:
            removed[doc_id].update(range(start, end))
    return {
        doc_id: [w for pos, w in enumerate(doc_words) if pos not in removed[doc_id]]
        for doc_id, doc_words in words.items()
    }


def spelling_variants(counts: dict[str, int], ratio: float = 5) -> dict[str, tuple]:
    """Map each word to (preferred form, root, count, neighbour count, count of the preferred form).

    Neighbours are found by enumerating every single-character edit.
    """
    alphabet = set("".join(counts))

    def find_neighbours(word: str) -> set[str]:
        splits = [(word[:pos], word[pos:]) for pos in range(len(word) + 1)]
        edits = {
            head + char + tail[n_deleted:]
            for head, tail in splits
            for char in ("", *alphabet)
            for n_deleted in (0, 1)
        }
        return {edit for edit in edits if edit in counts and edit != word}

    neighbours = {word: find_neighbours(word) for word in counts}
    most_frequent = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in most_frequent.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return {
        word: (
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    }
