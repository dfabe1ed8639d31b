"""Licence expressions against trying every set of accepted licences. The expressions are made up for the tests."""

import random
from itertools import combinations

from ticketlens.llm import licenses

NAMES = ["mit", "gpl-3.0-only", "apache-2.0", "bsd-3-clause"]


def random_expression(rng, depth=0):
    """Text and a function that tells whether a set of accepted licences is enough."""
    kind = rng.choice(["name", "with", "and", "or", "or", "and"]) if depth < 4 else "name"
    if kind in ("name", "with"):
        name = rng.choice(NAMES)
        text = name if kind == "name" else f"{name} with classpath-exception-2.0"
        return text, lambda accepted: text in accepted
    parts = [random_expression(rng, depth + 1) for _ in range(rng.randint(2, 3))]
    enough = all if kind == "and" else any
    return f" {kind} ".join(f"({text})" for text, _ in parts), lambda accepted: enough(test(accepted) for _, test in parts)


def test_required_licences_equal_trying_all_sets():
    rng = random.Random(4)
    several = 0
    for _ in range(400):
        text, test = random_expression(rng)
        named, required, sound = licenses.read_expression(text)
        everything = sorted(set(named))
        enough = [set(c) for n in range(len(everything) + 1) for c in combinations(everything, n) if test(set(c))]
        assert sound and enough and required == set.intersection(*enough)
        several += len(required) > 1
    assert several > 20


def test_operators_differ_and_no_licence_is_lost():
    read = licenses.read_expression
    assert read("mit or gpl")[:2] == (["mit", "gpl"], set()) and read("mit and gpl")[:2] == (["mit", "gpl"], {"mit", "gpl"})
    assert read("mit or gpl and bsd") == (["mit", "gpl", "bsd"], set(), True)  # and binds more tightly
    assert read("mit and gpl or mit") == (["mit", "gpl", "mit"], {"mit"}, True)
    assert read("(mit or apache-2.0) with x") == (["mit with x", "apache-2.0 with x"], set(), True)
    assert read("mit with (x or y)") == (["mit", "x", "y"], set(), False)
    assert read("(mit or gpl") == (["mit", "gpl"], set(), False) and read("mit and") == (["mit"], set(), False)
