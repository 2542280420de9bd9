"""Bootstrap confidence intervals for the AUC, from one run's counts in a few hundred score bins."""

import numpy as np
import pyarrow as pa


def bootstrap_auc_interval(bins, group_cols, num_replicates, confidence_level, seed):
    """Return one row with the exact AUC and its percentile bootstrap confidence interval.

    Resampling each class with replacement makes its per-bin counts multinomial, so the individual
    records are not needed. Pairs within the same bin keep their observed concordance rate.
    """
    bins = bins.sort_by("band")
    positives, negatives, concordant = (
        bins[c].to_numpy() for c in ("positives", "negatives", "wins")
    )
    positives, negatives = positives.astype(float), negatives.astype(float)
    num_pairs = positives.sum() * negatives.sum()
    within_bin_concordant = concordant - negatives * (np.cumsum(positives) - positives)
    within_bin_rate = within_bin_concordant / np.maximum(positives * negatives, 1)

    rng = np.random.default_rng(seed)
    sampled_positives, sampled_negatives = (
        rng.multinomial(int(counts.sum()), counts / counts.sum(), num_replicates)
        for counts in (positives, negatives)
    )
    positives_above = np.cumsum(sampled_positives, axis=1) - sampled_positives * (
        1 - within_bin_rate
    )
    aucs = (sampled_negatives * positives_above).sum(axis=1) / num_pairs
    low, high = np.quantile(
        aucs, [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
    ).clip(0, 1)
    metrics = {
        "auc": [concordant.sum() / num_pairs],
        "auc_low": [low],
        "auc_high": [high],
    }
    return pa.table({**{name: bins[name][:1] for name in group_cols}, **metrics})
