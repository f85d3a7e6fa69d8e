"""Lead records: contact normalisation, duplicate documents and identity clusters.

One person often appears as several lead records (one per origin system),
with the same document written with dots or spaces, or the same e-mail in
another case. These operators make such contacts comparable and group the
records of one person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.functions.columns import digits_only, nfc, squeeze_spaces
from clubledger.operators.components import component_labels
from clubledger.session import ensure_checkpoint_dir, written


def normalized_email(c) -> F.Column:
    e = F.lower(F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", ""))
    return F.when(F.length(e) > 0, e)


def lead_contact_normalize(leads: DataFrame) -> DataFrame:
    """Names in NFC with white space folded, e-mails trimmed and lower-cased, documents as digits."""
    return leads.select(
        "id",
        squeeze_spaces(nfc(F.col("nombre"))).alias("nombre"),
        squeeze_spaces(nfc(F.col("apellido"))).alias("apellido"),
        normalized_email("email").alias("email"),
        digits_only("documento").alias("documento"),
    )


LEAD_CONTACT_NORMALIZE_SQL = r"""
SELECT id,
  nullif(regexp_replace(trim(nfc_normalize(nombre), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\s+', ' ', 'g'), '') AS nombre,
  nullif(regexp_replace(trim(nfc_normalize(apellido), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\s+', ' ', 'g'), '') AS apellido,
  nullif(lower(trim(email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS email,
  nullif(regexp_replace(documento, '[^0-9]', '', 'g'), '') AS documento
FROM prospectos
"""


def duplicate_leads_by_document(leads: DataFrame) -> DataFrame:
    """Leads whose digits-only document is shared with another lead, with group size and first id.

    Group sizes come from a partial aggregate, written and joined back on the
    document, so the records of a document held by millions are split over tasks.
    """
    keyed = leads.select("id", digits_only("documento").alias("documento_norm")).where(
        F.col("documento_norm").isNotNull())
    groups = keyed.groupBy("documento_norm").agg(
        F.count(F.lit(1)).alias("group_size"), F.min("id").alias("first_id")
    ).where(F.col("group_size") > 1)
    groups = written(groups, "shared-documents")
    return keyed.join(groups, "documento_norm").select("documento_norm", "id", "group_size", "first_id")


DUPLICATE_LEADS_BY_DOCUMENT_SQL = """
WITH k AS (SELECT id, nullif(regexp_replace(documento, '[^0-9]', '', 'g'), '') AS documento_norm FROM prospectos),
g AS (SELECT documento_norm, count(*) AS group_size, min(id) AS first_id FROM k
      WHERE documento_norm IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT k.documento_norm, k.id, g.group_size, g.first_id FROM k JOIN g USING (documento_norm)
"""


def connected_components(members: DataFrame) -> DataFrame:
    """Connected components of records linked through shared keys.

    ``members`` holds (id, key) pairs; two ids are linked when they share a key.
    Returns (id, cluster_id) with cluster_id the smallest id of the component,
    for every id present in ``members``. Each member is linked to the smallest id
    of its key, so the links are never more than the (id, key) pairs.
    """
    ensure_checkpoint_dir(members.sparkSession)
    first = members.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("last"))
    first = first.where("b < last").select("key", "b").checkpoint()
    links = members.join(first, "key").select(F.col("id").alias("a"), "b")
    labels = component_labels(links)
    return members.select("id").distinct().join(labels, "id", "left").select(
        "id", F.coalesce("component", "id").alias("cluster_id"))


def lead_identity_clusters(leads: DataFrame) -> DataFrame:
    """Every lead with the smallest id and the size of the group of records of one person.

    Records are linked when their trimmed lower-case e-mails or digits-only
    documents are equal and non-empty, transitively.
    """
    keys = leads.select(
        "id",
        F.explode(F.array_compact(F.array(
            F.concat(F.lit("e:"), normalized_email("email")),
            F.concat(F.lit("d:"), digits_only("documento")),
        ))).alias("key"),
    )
    linked = connected_components(keys)
    clusters = (
        leads.select("id")
        .join(linked, "id", "left")
        .select("id", F.coalesce("cluster_id", "id").alias("cluster_id"))
        .checkpoint()
    )
    sizes = written(clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")), "cluster-sizes")
    return clusters.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")


def master_leads(leads: DataFrame) -> DataFrame:
    """(id, master_id) of every lead: the smallest id among the leads with the same document digits.

    A lead without a digit in its document is its own master. Masters come from a partial aggregate that is written
    and joined back, so a document that very many leads share is spread over tasks.
    """
    keyed = leads.select("id", digits_only("documento").alias("digits"))
    masters = written(keyed.where("digits IS NOT NULL").groupBy("digits").agg(
        F.min("id").alias("master_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "masters")
    return keyed.join(masters, "digits", "left").select("id", F.coalesce("master_id", "id").alias("master_id"))


def point_to_masters(sales: DataFrame, masters: DataFrame) -> DataFrame:
    """``sales`` with each known ``prospecto_id`` replaced by its master; NULL and unknown ones stay."""
    moved = masters.where("id != master_id").select(F.col("id").alias("prospecto_id"), "master_id")
    return sales.join(moved, "prospecto_id", "left").withColumn(
        "prospecto_id", F.coalesce("master_id", "prospecto_id")).select(sales.columns)


def merge_leads(leads: DataFrame, masters: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per master lead, with how many records it merges and the ``sales`` that point to it.

    Name, document, e-mail and phone each come from the smallest id of the group that
    has one which is not blank, unchanged. The merged lead is active if any of its records is.
    """
    def first_filled(column: str) -> F.Column:
        filled = F.when(F.trim(column) != "", F.struct("id", column))
        return F.min(filled)[column].alias(column)

    merged = leads.join(masters, "id").groupBy(F.col("master_id")).agg(
        *map(first_filled, ("nombre", "apellido", "documento", "email", "celular")),
        F.max("active").alias("active"), F.count(F.lit(1)).alias("merged")).withColumnRenamed("master_id", "id")
    sold = sales.groupBy(F.col("prospecto_id").alias("id")).agg(F.count(F.lit(1)).alias("sales"))
    return merged.join(sold, "id", "left").withColumn("sales", F.coalesce("sales", F.lit(0)))


LEAD_MASTER_MERGE_SQL = """
WITH k AS (SELECT *, coalesce(nullif(regexp_replace(documento, '[^0-9]', '', 'g'), ''), 'lead ' || id) AS k FROM prospectos),
m AS (SELECT id AS lead_id, min(id) OVER (PARTITION BY k) AS master_id FROM k),
s AS (SELECT master_id AS id, count(*) AS sales FROM ventas JOIN m ON prospecto_id = lead_id GROUP BY 1)
SELECT min(k.id) AS id, arg_min(nombre, k.id) FILTER (trim(nombre, ' ') <> '') AS nombre,
       arg_min(apellido, k.id) FILTER (trim(apellido, ' ') <> '') AS apellido,
       arg_min(documento, k.id) FILTER (trim(documento, ' ') <> '') AS documento,
       arg_min(email, k.id) FILTER (trim(email, ' ') <> '') AS email,
       arg_min(celular, k.id) FILTER (trim(celular, ' ') <> '') AS celular,
       bool_or(active) AS active, count(*) AS merged, coalesce(any_value(sales), 0) AS sales
FROM k JOIN m ON k.id = lead_id LEFT JOIN s ON s.id = master_id GROUP BY k
"""
