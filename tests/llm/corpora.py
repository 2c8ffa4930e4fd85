"""Helpers for building small test corpora. All words and languages are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "en": "th er on an ing ed sh wh ea ly".split(),
    "de": "sch ung ein ich ö ü keit ach zu pf".split(),
    "nl": "ij oe aa sch ge ui lijk een tje oo".split(),
    "fr": "eau é ou que ai eux è ment oi ç".split(),
    "es": "ción ñ os as ue ll rr ado í que".split(),
}

# Names that the operators use for intermediate columns.
CLASHING_NAMES = [
    "row",
    "id",
    "key",
    "bucket",
    "source",
    "path",
    "tokens",
    "spans",
    "words",
    "_key",
    "_entry",
    "a.b",
]


def words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, word_count: int, language: str = "en") -> str:
    return " ".join(words(rng, word_count, language))


def perturb_text(rng: random.Random, text: str, edit_count: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), edit_count):
        tokens[index] = words(rng, 1)[0]
    return " ".join(tokens)


def shingles(text: str, length: int = 5) -> set[tuple[str, ...]]:
    tokens = text.lower().split()
    return {
        tuple(tokens[start : start + length])
        for start in range(max(1, len(tokens) - length + 1))
    }


def jaccard(left: str, right: str) -> float:
    return len(shingles(left) & shingles(right)) / len(shingles(left) | shingles(right))


def brute_force_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using brute-force search."""
    components = {}
    for start in sorted(nodes):
        stack = [] if start in components else [start]
        components.setdefault(start, start)
        while stack:
            node = stack.pop()
            neighbours = [
                other
                for other in nodes
                if other not in components and has_edge(node, other)
            ]
            components.update(dict.fromkeys(neighbours, start))
            stack += neighbours
    return components
