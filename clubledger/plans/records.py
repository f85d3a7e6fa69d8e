"""Jobs over leads, the shared log, forecast requests and the message queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clubledger.operators import erasure, forecasts, leads, logs, messages, similar_names
from clubledger.session import new_work_dir, written
from clubledger.sources.tables import read_table


def lead_contact_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead names, e-mails and documents normalised so equal contacts compare equal."""
    return leads.lead_contact_normalize(read_table(spark, data_dir, "prospectos"))


def duplicate_leads_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads sharing a digits-only document number, with group size and first id."""
    return leads.duplicate_leads_by_document(read_table(spark, data_dir, "prospectos"))


def lead_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead records of one person, linked through shared e-mails or documents, transitively."""
    return leads.lead_identity_clusters(read_table(spark, data_dir, "prospectos"))


def lead_master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads that share a document merged into one, after writing every lead's master and the sales that point to it.

    The two tables are written to fresh folders; the source tables stay as they are.
    """
    source = read_table(spark, data_dir, "prospectos")
    masters = written(leads.master_leads(source), "lead-masters")
    sales = written(leads.point_to_masters(read_table(spark, data_dir, "ventas"), masters), "ventas-by-master")
    return leads.merge_leads(source, masters, sales)


def erase_person_data(spark: SparkSession, data_dir: str, requests: DataFrame, report_store: str) -> DataFrame:
    """Carry out erasure requests (lead ids in column ``id``) in a new copy of the leads and in the stored cash reports.

    The ids of all covered leads are written as proof. Returns the new lead table with ``erased``; the source tables stay as they are.
    """
    people = read_table(spark, data_dir, "prospectos")
    covered = written(erasure.covered_leads(people, requests), "erased-lead-ids")
    erasure.erase_from_reports(report_store, read_table(spark, data_dir, "ventas"), covered)
    return written(erasure.erase_leads(people, covered), "prospectos-after-erasure")


def misspelt_lead_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of full names of leads that differ by one or two letters."""
    return similar_names.misspelt_lead_names(read_table(spark, data_dir, "prospectos"))


def shared_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every writer's lines to a fresh shared log, one folder per writer, and read it back."""
    log_path = new_work_dir(spark, "shared_log")
    logs.log_append(read_table(spark, data_dir, "shared_log"), log_path)
    return logs.log_read(spark, log_path)


def shared_log_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole shared log in append order (run, then sequence number)."""
    return logs.in_append_order(read_table(spark, data_dir, "shared_log"))


def log_run_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's log as one text, lines joined by line feeds in append order."""
    return logs.log_run_text(read_table(spark, data_dir, "shared_log"))


def log_lines_per_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per writer: lines, blank lines, distinct runs and the run range."""
    return logs.log_lines_per_writer(read_table(spark, data_dir, "shared_log"))


def queue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer stamp: messages logged as sent, as received, and the difference."""
    return logs.queue_reconciliation(read_table(spark, data_dir, "shared_log"))


def queue_backlog_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run of the shared log: how many messages were waiting at most, when, and at the end."""
    return logs.queue_backlog_by_run(read_table(spark, data_dir, "shared_log"))


def forecast_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast records: date, both temperature scales and the summary label."""
    return forecasts.forecast_records(read_table(spark, data_dir, "forecasts"))


def forecast_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forecast objects as JSON lines to a fresh folder and return them."""
    out = forecasts.forecast_json(forecast_records(spark, data_dir))
    forecasts.write_json_lines(out, new_work_dir(spark, "forecast_json"))
    return out


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages more than an hour behind something an earlier file held, with how late."""
    return messages.late_messages(read_table(spark, data_dir, "queue_messages"))


def producer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each producer's activity sessions, split at pauses longer than a minute."""
    return messages.producer_sessions(read_table(spark, data_dir, "queue_messages"))


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical resent messages with their number of copies."""
    return messages.resent_messages(read_table(spark, data_dir, "queue_messages"))


def heavy_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer stamps sending at least 5 % of all messages, counted in bounded memory."""
    return messages.heavy_producers(read_table(spark, data_dir, "queue_messages"))


def producer_hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per producer stamp and hour, with the mean rate per second."""
    return messages.producer_hourly_rates(read_table(spark, data_dir, "queue_messages"))
