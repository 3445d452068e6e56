"""License labels, packings and mixes against plain versions.  Notices are altered on purpose."""

from __future__ import annotations

import random
import time
from functools import cache

import pytest

from larkspur.llm.licenses import scan_licenses
from larkspur.llm.mixing import fit_lengths
from larkspur.llm.packing import bin_completion


def test_only_the_named_license_counts(spark):
    texts = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc", "Licensed under CC BY-SA 4.0.": "cc-by-sa", "Lisensed undr CC BY-NC 4.0": "cc-by-nc",
        "Released under the BSD license": "", "Released under the GPL license": "", "Released under the ISC license": "", "Releazed under the MIT license": "mit",
        "Subject to the terms of the Mozila Public License": "", "subject to teh terms of the Mozilla Public License": "mpl", "Licensed under CC BY 4.0": "",
        "Released under the MIT license. Licensed under CC BY-SA 4.0": "cc-by-sa,mit", "Licensed under the GNU Lesser General Public License": "gpl",
    }
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {list(texts)[r["doc_id"]]: r["labels"] for r in found} == texts


def test_time_grows_with_the_text(spark):
    def seconds(n):
        docs = spark.createDataFrame([(1, "Released undr the MIT license, " * n)], "doc_id long, text string")
        start = time.perf_counter()
        (row,) = scan_licenses(docs).collect()
        assert (row["n_base"], len(row["notices"]), row["last_word"]) == (n, n, 5 * n - 2)
        return time.perf_counter() - start

    seconds(10)
    assert seconds(40_000) < 8 * seconds(10_000) + 5


def fewest_bins(sizes, capacity):
    @cache
    def least(left, room):
        if not left:
            return 0
        return min(
            least(left[:i] + left[i + 1 :], room - size) if size <= room else 1 + least(left[:i] + left[i + 1 :], capacity - size)
            for i, size in enumerate(left) if not i or left[i - 1] != size
        )

    return least(tuple(sorted(sizes)), 0)


@pytest.mark.parametrize("seed", range(60))
def test_small_packings_are_optimal(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))]
    assert len(bin_completion(sizes, 20)) == fewest_bins(sizes, 20)


def test_mix_of_long_documents_meets_its_target():
    rng = random.Random(2)
    for _ in range(50):
        counts = {rng.randrange(1, 60_000): rng.randrange(1, 40) for _ in range(30)} | {rng.randrange(1, 50): 9 for _ in range(9)}
        sizes, n = list(counts), list(counts.values())
        target = rng.random() * 3 * sum(s * c for s, c in counts.items())
        plan = fit_lengths(sizes, n, target)
        assert all(0 <= more <= c for (_, more), c in zip(plan, n))
        assert abs(sum(s * (copies * c + more) for s, c, (copies, more) in zip(sizes, n, plan)) - target) <= 2 + target / 100_000  # few short documents are left to choose from
        share = target / sum(s * c for s, c in counts.items()) % 1
        assert sum(abs(more - share * c) for (_, more), c in zip(plan, n)) / sum(n) < 0.2  # every length gives its part
