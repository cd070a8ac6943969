"""The links of a band connect exactly the rows that comparing all pairs would connect."""

from __future__ import annotations

import numpy as np
import pytest

from linecut.llm.near_duplicates import band_shape, least_agreement, likely_links, mix, signatures


def groups(n: int, links: list[tuple[int, int]]) -> list[int]:
    """The least row that each row reaches."""
    label = list(range(n))
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("seed", range(20))
def test_links_connect_what_all_pairs_connect(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 15, 12)
    bands = np.repeat(np.arange(12), sizes)
    centres = rng.integers(0, 4, (4, 40), dtype=np.uint8)
    bins = centres[rng.integers(0, 4, len(bands))]
    changed = rng.random(bins.shape) < 0.2
    bins = np.where(changed, rng.integers(0, 4, bins.shape, dtype=np.uint8), bins)
    least = 29
    a, b = likely_links(bands, bins, least)
    pairs = [
        (i, j)
        for i in range(len(bands))
        for j in range(i)
        if bands[i] == bands[j] and (bins[i] == bins[j]).sum() >= least
    ]
    assert groups(len(bands), list(zip(a.tolist(), b.tolist(), strict=True))) == groups(len(bands), pairs)
    assert len(a) <= len(bands) - 12
    assert all((bins[i] == bins[j]).sum() >= least for i, j in zip(a, b, strict=True))


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("union", [20, 300, 2000])
def test_pairs_just_similar_enough_agree_in_enough_bins(percent, union):
    rng = np.random.default_rng(union)
    bands, rows = band_shape(percent)
    shared, sets = percent * union // 100, []
    for _ in range(200):
        items = rng.integers(0, 2**64, union, dtype=np.uint64)
        sets += [np.sort(items[:shared]), np.sort(items)]
    cuts = np.cumsum([0, *map(len, sets)])
    signs = mix(signatures(np.concatenate(sets), cuts, bands * rows)) & np.uint64(255)
    assert ((signs[::2] == signs[1::2]).sum(1) >= least_agreement(percent, bands * rows)).all()
