"""Streaming monitors for issued certificates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselens.functions.parsing import date_of
from courselens.functions.text import is_missing
from courselens.plans.certificates import get_dated_certificates
from courselens.plans.scope import get_scoped_course_ids
from courselens.streaming.monitor import Monitor


class DailyCertificates(Monitor):
    """Count distinct certificates per channel and day."""

    schema = "channel_id STRING, issued_on DATE, certificate_count BIGINT"
    keys = ["channel_id", "issued_on"]

    def _stream(self) -> DataFrame:
        certificates = self.catalog.source.stream("certificates").filter(
            ~is_missing("channel_id")
        )
        return (
            get_dated_certificates(certificates)
            .groupBy(self.keys)
            .agg(F.count("*").alias("certificate_count"))
        )

    def _merge(self, batch_df: DataFrame, version: int) -> None:
        if version > self.table.last_version():
            self.table.commit(batch_df, version)
        else:
            # A replayed batch is already committed, but must still be evaluated to update the streaming state.
            batch_df.write.format("noop").mode("append").save()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The batch is written unchanged, so there is no need to materialize it first.
        self._merge(batch_df, batch_id + 1)


class CertificateStatus(Monitor):
    """Track whether each of the team's courses has issued a certificate, and its first and last issue dates."""

    schema = "channel_id STRING, has_certificate INT, first_issued_on DATE, last_issued_on DATE"
    keys = found_by = ["channel_id"]

    def _prepare(self) -> None:
        initial_status = {
            "has_certificate": F.lit(0),
            "first_issued_on": F.lit(None),
            "last_issued_on": F.lit(None),
        }
        self.table.create(
            get_scoped_course_ids(self.catalog).withColumns(initial_status)
        )

    def _stream(self) -> DataFrame:
        issued_on = date_of("issued_at")
        return (
            self.catalog.source.stream("certificates")
            .groupBy("channel_id")
            .agg(
                F.min(issued_on).alias("first_issued_on"),
                F.max(issued_on).alias("last_issued_on"),
            )
        )

    def _merge(self, batch_df: DataFrame, version: int) -> None:
        courses = self.table.read(among=batch_df.select("channel_id")).select(
            "channel_id"
        )
        self.table.commit(
            batch_df.join(courses, "channel_id").withColumn(
                "has_certificate", F.lit(1)
            ),
            version,
        )
