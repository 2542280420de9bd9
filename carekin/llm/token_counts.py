"""Incrementally maintained token totals by source, language and tokenizer version.

A ledger stores the latest counts for each document. Each batch becomes signed deltas: positive for
new counts and negative for the counts it updates or deletes. The deltas are summed into the totals,
so text is never rescanned, and partial aggregation reduces a skewed source to one row per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from carekin.llm import byte_bpe
from carekin.operators.frames import union_all
from carekin.sources.keyed_table import KeyedTable
from carekin.sources.outputs import Output, Version, to_version_label
from carekin.sources.scratch import materialize, scratch_scope

WORD_TOKENIZER = "words"
GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_KEY_COLUMNS = ["doc_id", "tokenizer"]
_METRIC_COLUMNS = ["n_docs", "n_tokens", "n_bytes"]
_COUNTS_SCHEMA = """
    doc_id BIGINT, tokenizer STRING, n_tokens BIGINT, n_bytes BIGINT, source STRING, lang STRING
"""
_TOTALS_SCHEMA = """
    source STRING, lang STRING, tokenizer STRING, n_docs BIGINT, n_tokens BIGINT, n_bytes BIGINT
"""


def count_words(docs: DataFrame) -> DataFrame:
    """Count words for ``TokenLedger.commit`` under version ``WORD_TOKENIZER``. Null text counts as 0."""
    count_expr = r"regexp_count(coalesce(text, ''), '[^\\x20\\x09-\\x0D]+')"
    return (
        _select_doc_metadata(docs, WORD_TOKENIZER)
        .selectExpr("*", f"bigint({count_expr}) AS n_tokens")
        .drop("text")
    )


def count_tokens(
    docs: DataFrame, tokenizer: byte_bpe.Tokenizer, version: str
) -> DataFrame:
    """Like ``count_words``, but count byte-level BPE tokens under the given tokenizer ``version``."""
    encoded = byte_bpe.encode(_select_doc_metadata(docs, version), tokenizer)
    return encoded.selectExpr("*", "length(ids) DIV 4 AS n_tokens").drop("ids")


class TokenLedger:
    """Per-document counts and their totals, stored in one folder. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.output = Output(spark, folder)
        self.counts = KeyedTable(self.output, _COUNTS_SCHEMA, _KEY_COLUMNS)

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` for each non-empty group.

        A null source or language forms its own group.
        """
        if latest := next(self.output.history(), None):
            return latest.read("totals")
        return self.output.spark.createDataFrame([], _TOTALS_SCHEMA).limit(0)

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch atomically. Return False if ``batch_id`` was already committed.

        All counts for the ``doc_id`` values in ``deleted`` are removed first; unknown ids are
        ignored. Rows of ``counts``, including their source and language, are then upserted by id
        and tokenizer version. For duplicate keys, the row with the most tokens is kept. Rows with
        a null id are added to the totals permanently. Null counts become 0 and null versions ''.
        """
        label = to_version_label(str(batch_id))
        if self.output.find(label):
            return False
        empty_df = self.output.spark.createDataFrame([], _COUNTS_SCHEMA).limit(0)
        with scratch_scope(self.output.spark), self.output.publish(label) as version:
            self._apply(
                version, *(empty_df if df is None else df for df in (counts, deleted))
            )
        return True

    def reconcile(self, batch_id: str, docs: DataFrame, counts: DataFrame) -> bool:
        """Commit ``counts`` for a full corpus snapshot, deleting stored ids missing from ``docs``."""
        stored_ids = self.counts.read().select("doc_id")
        return self.commit(
            batch_id, counts, stored_ids.join(docs[["doc_id"]], "doc_id", "left_anti")
        )

    def _apply(self, version: Version, counts: DataFrame, deleted: DataFrame) -> None:
        counts = counts.selectExpr(
            "bigint(doc_id) AS doc_id",
            "coalesce(string(tokenizer), '') AS tokenizer",
            *(
                f"coalesce(bigint({name}), 0) AS {name}"
                for name in ("n_tokens", "n_bytes")
            ),
            *(f"string({name}) AS {name}" for name in ("source", "lang")),
        )
        counts = materialize(counts)
        max_record = expr("max(struct(n_tokens, n_bytes, source, lang)) AS held")
        upserts = (
            counts.filter("doc_id IS NOT NULL").groupBy(*_KEY_COLUMNS).agg(max_record)
        )
        upserts = materialize(upserts.select(*_KEY_COLUMNS, "held.*"))

        affected_ids = union_all(
            [
                upserts.select(*_KEY_COLUMNS),
                deleted.selectExpr("bigint(doc_id) AS doc_id"),
            ]
        )
        affected_ids = affected_ids.filter("doc_id IS NOT NULL").groupBy("doc_id")
        change_exprs = [
            "bool_or(tokenizer IS NULL) AS deleted",
            "collect_set(tokenizer) AS recounted",
        ]
        affected_ids = materialize(affected_ids.agg(*map(expr, change_exprs)))
        old_counts = self.counts.read(only=affected_ids.select("doc_id")).join(
            affected_ids, "doc_id"
        )
        old_counts = old_counts.withColumn(
            "recounted", expr("array_contains(recounted, tokenizer)")
        )
        old_counts = materialize(old_counts.filter("deleted OR recounted"))

        new_counts = upserts.unionByName(counts.filter("doc_id IS NULL"))
        delta = version.write(
            "delta",
            _sum_totals(
                [_to_signed_deltas(new_counts, 1), _to_signed_deltas(old_counts, -1)]
            ),
        )
        version.write(
            "totals", _sum_totals([self.totals(), delta]).filter("n_docs > 0")
        )
        self.counts.write_changes(
            version, upserts, deletes=old_counts.filter("NOT recounted")
        )


def _select_doc_metadata(docs: DataFrame, version: str) -> DataFrame:
    n_bytes = expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes")
    tokenizer = lit(version).alias("tokenizer")
    return docs.select("doc_id", "source", "lang", tokenizer, n_bytes, "text")


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    metric_exprs = (f"{sign} * {name} AS {name}" for name in ("n_tokens", "n_bytes"))
    return counts.selectExpr(*GROUP_COLUMNS, f"{sign}L AS n_docs", *metric_exprs)


def _sum_totals(dfs: list[DataFrame]) -> DataFrame:
    return (
        union_all(dfs)
        .groupBy(*GROUP_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
    )
