"""Source reports, mixtures and the dataset manifest against plain Python."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from fieldhouse.llm import merkle_manifest, source_mixture

#: Odd rows: nulls in every column, empty and blank texts, a repeated row, one very long text.
ODD = [(None, "some words here", "en", "a", 3), (2, None, None, None, None), (3, "", "en", "b", 0), (4, " \n ", None, "c", 2),
       (5, "twice", "fr", "a", 5), (5, "twice", "fr", "a", 5), (6, "ÉA·b1É " * 60_000, "en", None, 9)]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        out.append(nodes)
    return out


def siblings(tree, place):
    for level in tree[:-1]:
        yield level[place ^ 1] if place ^ 1 < len(level) else None, place & 1
        place >>= 1


def test_positions_follow_completion():
    for leaves in range(1, 20):
        height = (leaves - 1).bit_length()
        log = merkle_manifest.append_log([f"{i}" for i in range(leaves)], height)
        tree = levels([f"{i}" for i in range(leaves)])
        found = {merkle_manifest.position(level, place, leaves): node for level, nodes in enumerate(tree) for place, node in enumerate(nodes)}
        assert [found[i] for i in range(len(log))] == log


def test_targets_stop_at_three_times_a_source():
    got = source_mixture.source_targets({"a": 100, "b": 10, "c": 0, None: 890}, {"a": 1, "b": 3, "c": 5, None: 1})
    assert got == {"a": 300, "b": 30, "c": 0, None: 670}


def test_quotas_are_split_exactly():
    quotas = np.array([5000, 0, 7, 90_000])
    dealt = source_mixture.split_quotas(quotas, 13, np.random.default_rng(1))
    assert dealt.shape == (13, 4) and (dealt >= 0).all() and (dealt.sum(axis=0) == quotas).all() and np.ptp(dealt.sum(axis=1)) <= 4
