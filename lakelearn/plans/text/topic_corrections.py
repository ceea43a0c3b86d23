"""Incremental updates to a topic model's token counts from label corrections, without a full recompute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from lakelearn.functions.text import tokens
from lakelearn.operators.joins import lookup_thinned
from lakelearn.operators.revisions import latest
from lakelearn.sources.folders import Folder
from lakelearn.sources.stored import CountTable, UpsertTable, VersionedTable
from lakelearn.sources.tables import TICKETS, TOPIC_CORRECTIONS
from lakelearn.sources.workspace import (
    materialize,
    resolve_output_folder,
    releases_scratch,
)

_COUNTS_SCHEMA = "topic string, token string, n bigint"
_LABELS_SCHEMA = (
    "ticket_id bigint, topic string, corrected_at timestamp_ntz, correction_id bigint"
)


@releases_scratch
def topic_model_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge label corrections into the stored token counts, and return each count before and after.

    Only corrected tickets are re-tokenized. The merge is idempotent for tickets and corrections that
    were already processed, and corrections may arrive out of order.
    """
    model = IncrementalTokenCounts(
        resolve_output_folder(spark, output_dir, "topic_model_merge")
    )
    model.update(TICKETS.read(spark, data_dir), TOPIC_CORRECTIONS.read(spark, data_dir))
    return model.changes()


class IncrementalTokenCounts:
    """Token ``counts`` per topic, with the ``labels`` under which each ticket is currently counted.

    Each step reads ``labels`` as of the ``counts`` version and commits ``counts`` after writing ``labels``,
    so a step interrupted between the two writes has no effect.
    """

    def __init__(self, folder: Folder):
        self.counts = CountTable(folder / "counts", ["topic", "token"], _COUNTS_SCHEMA)
        self.uncorrected = CountTable(
            folder / "uncorrected_counts", ["topic", "token"], _COUNTS_SCHEMA
        )
        self.labels = UpsertTable(folder / "labels", ["ticket_id"], _LABELS_SCHEMA)
        self.set_aside = VersionedTable(
            folder / "unknown_ticket_corrections", TOPIC_CORRECTIONS.schema
        )

    def update(self, tickets: DataFrame, corrections: DataFrame) -> None:
        """Ingest new tickets and corrections. ``tickets`` must include corrected tickets, as bodies are not stored."""
        self._add_tickets(tickets)
        self._apply_corrections(corrections, tickets)

    def changes(self) -> DataFrame:
        """Diff uncorrected and corrected counts per topic and token: ``n_before``, ``n_after`` and merge ``action``."""
        before = self.uncorrected.read().selectExpr(
            "topic", "token", "n AS n_before", "0L AS n_after"
        )
        after = self.counts.read().selectExpr(
            "topic", "token", "0L AS n_before", "n AS n_after"
        )
        grouped = before.unionByName(after).groupBy("topic", "token")
        return grouped.agg(
            F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")
        ).withColumn(
            "action",
            when(col("n_before") == 0, "insert")
            .when(col("n_after") == 0, "delete")
            .when(col("n_before") == col("n_after"), "keep")
            .otherwise("update"),
        )

    def _add_tickets(self, tickets: DataFrame) -> None:
        """Add the token counts of new labelled tickets under their original topics."""
        version = self.counts.versions.next_version()
        new_tickets = tickets.filter("topic IS NOT NULL").select(
            "ticket_id", "body", "topic"
        )
        if version:
            # Anti-join on ids first to avoid shuffling the bodies of tickets that are already counted.
            current_labels = self.labels.read(before=version)
            new_ids = (
                new_tickets.select("ticket_id")
                .distinct()
                .join(current_labels, "ticket_id", "left_anti")
            )
            new_tickets = lookup_thinned(
                new_tickets, materialize(new_ids), ["ticket_id"], "left_semi"
            )
        count_deltas = materialize(
            _count_tokens(new_tickets.distinct().withColumn("sign", lit(1)))
        )
        null_correction_columns = (
            "CAST(NULL AS timestamp_ntz) AS corrected_at",
            "bigint(NULL) AS correction_id",
        )
        self.labels.upsert(
            new_tickets.drop("body")
            .distinct()
            .selectExpr("*", *null_correction_columns),
            version,
        )
        self.uncorrected.add(count_deltas, version)
        self.counts.add(count_deltas, version)

    def _apply_corrections(self, corrections: DataFrame, tickets: DataFrame) -> None:
        """Reassign each corrected ticket's token counts to the topic of its latest correction.

        Corrections for unknown tickets are stored and retried in later runs.
        """
        version = self.counts.versions.next_version()
        corrections = corrections.unionByName(self.set_aside.read())
        latest_corrections = materialize(
            latest(corrections, "ticket_id", ["corrected_at", "correction_id"], "topic")
        )
        corrected_tickets = lookup_thinned(
            tickets.select("ticket_id", "body"), latest_corrections, ["ticket_id"]
        ).distinct()
        current_labels = self.labels.read(before=version).selectExpr(
            "ticket_id",
            "topic AS counted_as",
            "struct(corrected_at, correction_id) AS applied",
        )
        matched = materialize(
            corrected_tickets.join(current_labels, "ticket_id", "left")
        )
        pending = matched.filter(
            "applied IS NULL OR struct(corrected_at, correction_id) > applied"
        )
        label_deltas = pending.filter("NOT topic <=> counted_as").selectExpr(
            "ticket_id", "body", "stack(2, counted_as, -1, topic, 1) AS (topic, sign)"
        )
        self.labels.upsert(
            pending.select("ticket_id", "topic", "corrected_at", "correction_id"),
            version,
        )
        self.counts.add(
            _count_tokens(label_deltas.filter("topic IS NOT NULL")), version
        )
        # A correction is removed from the retry table only after it is applied, and reapplying it is idempotent.
        unmatched = lookup_thinned(
            corrections, matched.select("ticket_id"), ["ticket_id"], "left_anti"
        )
        self.set_aside.replace(unmatched.select(corrections.columns).distinct())


def _count_tokens(tickets: DataFrame) -> DataFrame:
    occurrences = tickets.select(
        "topic", "sign", explode(tokens("body")).alias("token")
    )
    return occurrences.groupBy("topic", "token").agg(F.sum("sign").alias("n"))
