"""Tests for DOM tree matching. All test pages are synthetic."""

import math
import random

import pytest

from runlake.llm import dom
from runlake.llm.dom import match_trees, parse


def test_matches_all_shared_blocks_in_long_lists_of_unequal_length():
    shared_html = "".join(f"<p>constant {n}" for n in range(80))
    seed_tree, page_tree = (
        parse(shared_html + "".join(f"<p>{size} {n}" for n in range(size)))
        for size in (40, 400)
    )
    assert (
        sum(
            left.text == right.text
            for left, right in match_trees(seed_tree, page_tree)[1]
            if left.text
        )
        == 80
    )


@pytest.mark.parametrize("seed", range(10))
def test_long_list_alignment_score_matches_full_dp_table(seed, monkeypatch):
    rng = random.Random(seed)
    blocks = ["<p>{}</p>", "<h2>{}</h2>", "<div>{}</div>", "<div><p>{}<p>{}</div>"]
    left, right = (
        parse(
            "".join(
                rng.choice(blocks).format(*rng.choices(range(3 + 30 * seed), k=2))
                for _ in range(size)
            )
        )
        for size in rng.sample(range(101, 250), 2)
    )
    score, pairs = match_trees(left, right)
    matched_node_ids = [b.number for a, b in sorted(pairs)]
    monkeypatch.setattr(dom, "_MOST_CELLS", math.inf)
    assert score == match_trees(left, right)[0] and matched_node_ids == sorted(
        set(matched_node_ids)
    )
