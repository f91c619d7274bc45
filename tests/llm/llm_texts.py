"""Helpers shared by the tests of text operations."""

from __future__ import annotations

import random

import pytest

WORD = r"[^\x20\x09-\x0D]+"


def bits_apart(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def groups_of(nodes, links) -> set[frozenset]:
    """Connected groups, found by merging sets."""
    group = {n: {n} for n in nodes}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {frozenset(g) for g in group.values()}


def prose(seed: int, words: int) -> str:
    """Made-up text in lines of ten words."""
    rnd = random.Random(seed)
    made = ["".join(rnd.choices(["ba", "do", "ki", "lu", "me", "ro", "ti", "vé"], k=rnd.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(made[i : i + 10]) for i in range(0, words, 10))


def texts() -> dict[int, str | None]:
    long = prose(1, 200)
    return {
        1: long,
        2: long,  # a copy
        3: prose(2, 120) + "\n" + "\n".join(long.split("\n")[4:12]) + "\n" + prose(3, 80),  # shares eighty words
        4: None,
        5: "",
        6: " \n\t\n ",
        7: "Word",
        8: "same line\n" * 40,
        9: prose(4, 6000),
        10: prose(5, 90).replace(" ", "\x0b", 5) + "é🙂\x00",
        11: prose(1, 200) + " end",
        12: prose(6, 60),
    }


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, component_id string"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls in every column, a repeated row, a row without id and columns named like results."""
    rows = [(i, t, "xx", f"host{i % 3}", None, "a", None) for i, t in texts().items()]
    rows += [(12, texts()[12], None, None, 5, None, "b"), (None, prose(7, 70), None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
