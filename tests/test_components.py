"""Connected components of a chain, a star, and odd links."""

from __future__ import annotations

from skymesh.operators.components import components
from skymesh.session import Scratch


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(300, 340)] + [(7, 7), (7, 300), (300, 7), (None, 7)]
    found = components(spark.createDataFrame(chain + star, "a long, b long"), Scratch(spark, "components")).collect()
    expected = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(300, 340)]}
    assert {r.id: r.component for r in found} == expected and len(found) == len(expected)
