"""Connected components against a plain union of sets."""

import random

from cohortspark.llm.components import components


def test_components(spark):
    rng = random.Random(8)
    links = [(n, n + 1) for n in range(100, 140)] + [(200, n) for n in range(201, 240)] + [(rng.randint(0, 90), rng.randint(0, 90)) for _ in range(50)]
    least = {n: n for link in links for n in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    own = {n for a, b in links if a != b for n in (a, b)}
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((n, c) for n, c in least.items() if n in own)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
