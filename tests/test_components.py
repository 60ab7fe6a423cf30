"""Connected components against repeated merging of labels."""

from __future__ import annotations

import numpy as np

from crashlens.operators.components import connected_components


def test_connected_components(spark):
    rng = np.random.default_rng(1)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(i, i + 1) for i in range(1000, 1040)]
    root = {n: n for link in links if link[0] != link[1] for n in link}
    for _ in range(60):
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == root and len(found) == len(root)
