"""Synthetic training data with per-pool baselines, weekend dips, noise and spikes."""

from random import Random

from tests import made_up
from tests.made_up import address, day

DAY_OFFSETS = [offset for offset in range(-130, 0) if offset != -60]


def _sample_tx_count(rng: Random, baseline: float, offset: int) -> int:
    weekend_factor = 0.6 if day(offset).weekday() >= 5 else 1
    spike_factor = 8 if rng.random() < 0.02 else 1
    return int(baseline * weekend_factor * spike_factor * rng.lognormvariate(0, 0.35))


def generate_learnable_rows() -> dict[str, list[dict]]:
    """Generate over 2000 examples, covering inactive, unregistered and missing-date pools."""
    rng = Random(7)
    baselines = {address(index): 1.5**index - 1 for index in range(26)}
    pools_with_gaps = [address(3), address(20)]
    metrics = [
        made_up.make_metric_row(pool, offset, _sample_tx_count(rng, baseline, offset))
        for pool, baseline in baselines.items()
        for offset in DAY_OFFSETS
        if pool not in pools_with_gaps or rng.random() < 0.7
    ]
    swaps = [
        made_up.make_swap_file_row(pool, offset, tx=rng.randrange(3))
        for index, pool in enumerate([*baselines, None])
        for offset in DAY_OFFSETS
        for _ in range(_sample_tx_count(rng, 1 + index / 4, offset))
    ]
    return {
        "daily_metrics": metrics,
        "pools": [
            made_up.make_pool_row(pool, fee_tier=rng.choice([0, 500]))
            for pool in baselines
        ][:-2],
        "swap_files": swaps,
        "pool_info": [{"pool_address": address(1), "pool_name": "USDC/DAI"}],
    }
