"""Sum matching rule confidences for a block of histories, without materializing their join."""

import numpy as np
import pyarrow as pa

from carekin.operators.kernels.selection import largest

SUM_SCHEMA = "person_id BIGINT, place BIGINT, units BIGINT"
# Antecedents whose rules cover more than this fraction of a shard's drugs use a dense vector.
_DENSITY_THRESHOLD = 1 / 4
_SUMS_PER_BATCH = 1 << 19


def top_rule_sums(histories, rules, n):
    """Return each history's ``n`` new drugs with the largest positive confidence sums.

    Ties go to the lower ``place``. ``rules`` has one row per antecedent drug (``taken``), with its
    consequents' indices (``places``) and confidences (``units``). Null units mark the antecedent's
    own index.
    """
    results = [np.empty((3, 0), np.int64)]
    if histories.num_rows and rules.num_rows:
        drug_indices, rules_by_antecedent = _index_by_antecedent(rules)
        for batch in histories.to_batches(_SUMS_PER_BATCH // len(drug_indices) + 1):
            sums = np.zeros((batch.num_rows, len(drug_indices)))
            for history_sums, concepts in zip(sums, batch["concepts"].to_pylist()):
                for columns, confidences in filter(
                    None, map(rules_by_antecedent.get, concepts)
                ):
                    history_sums[columns] += confidences
            row, column = largest(sums.clip(min=0, out=sums), n)
            ids = batch["person_id"].to_numpy()[row]
            results.append(
                [ids, drug_indices[column], sums[row, column].astype(np.int64)]
            )
    return pa.table(list(np.hstack(results)), ["person_id", "place", "units"])


def _index_by_antecedent(rules):
    """Return the shard's sorted drug indices and a map of antecedent to (columns, confidences)."""
    drug_indices = np.sort(rules["places"].combine_chunks().flatten().unique())
    rules_by_antecedent = {}
    for antecedent, consequents, confidences in zip(
        rules["taken"].to_pylist(), rules["places"], rules["units"]
    ):
        columns = drug_indices.searchsorted(consequents.values.to_numpy())
        confidences = confidences.values.fill_null(-np.inf).to_numpy()
        if len(columns) > len(drug_indices) * _DENSITY_THRESHOLD:
            columns, confidences = slice(None), np.bincount(
                columns, confidences, len(drug_indices)
            )
        rules_by_antecedent[antecedent] = columns, confidences
    return drug_indices, rules_by_antecedent
