"""Naive reference implementations of the operators, and synthetic text to test them on."""

import math
import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id bigint, text string"
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Edge-case rows that every operator must handle.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (None, "a row without an id"),
    (None, None),
    (9004, "Said TWICE in the same words"),
    (9004, "Said TWICE in the same words"),
    (9004, "the same id with another text"),
    (9005, "ÉCOLE école\u00a0no-break 😀 \x00 nul"),
]


def generate_words(rng: random.Random, count: int, vocab_size: int = 3000) -> list[str]:
    """Generate synthetic words with a skewed distribution: a few are frequent and most are rare."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def build_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def compute_jaccard_components(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> Counter:
    """Compute (doc_id, n_shingles, component_id, n_links) for each row using all-pairs Jaccard similarity."""
    shingle_ids = {}
    shingle_sets = [
        {
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in build_shingles(text, shingle_size)
        }
        for _, text in rows
    ]
    components = [{idx} for idx in range(len(rows))]
    degrees = Counter()
    for i, j in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if min_size and 100 * min_size >= threshold_percent * max_size:
            intersection_size = len(shingle_sets[i] & shingle_sets[j])
            if 100 * intersection_size >= threshold_percent * (
                min_size + max_size - intersection_size
            ):
                degrees.update((i, j))
                if components[i] is not components[j]:
                    components[i] |= components[j]
                    for idx in components[j]:
                        components[idx] = components[i]
    component_ids = [
        min(
            (rows[idx][0] for idx in component if rows[idx][0] is not None),
            default=None,
        )
        for component in components
    ]
    return Counter(
        (doc_id, len(shingle_sets[idx]), component_ids[idx], degrees[idx])
        for idx, (doc_id, _) in enumerate(rows)
    )


class ReferencePPMModel:
    """Reference PPM model (escape method C with exclusion) that scores one symbol at a time."""

    END = 0xFF

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.seen = defaultdict(Counter)
        for (context, symbol), count in Counter(
            ngram for text in texts for ngram in self._steps(text)
        ).items():
            for context_length in range(order + 1):
                self.seen[context[order - context_length :]][symbol] += count

    def _steps(self, text: str | None):
        padded = (
            bytes([self.END] * self.order) + (text or "").encode() + bytes([self.END])
        )
        return (
            (padded[pos - self.order : pos], padded[pos])
            for pos in range(self.order, len(padded))
        )

    def probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for context_length in range(self.order, -1, -1):
            if counts := self.seen.get(context[self.order - context_length :]):
                total = sum(
                    count
                    for candidate, count in counts.items()
                    if candidate not in excluded
                ) + len(counts)
                if symbol in counts:
                    return escape_prob * counts[symbol] / total
                escape_prob *= len(counts) / total
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(
            count * math.log10(self.probability(*ngram))
            for ngram, count in Counter(self._steps(text)).items()
        )
