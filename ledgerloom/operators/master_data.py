"""Master-data quality of partners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.hierarchy import normalized_tax_id


def partner_data_quality(partners: DataFrame) -> DataFrame:
    """Per company: partners, missing and untidy e-mails, untidy names, shared tax ids, inactive.

    ``partners`` is the latest version of every partner.  A tax id is shared
    when another partner of the same company holds the same normalized value;
    those are counted per tax id first, so a widely shared value is reduced
    map-side.
    """
    email = F.col("email")
    name = F.col("name")
    tax = partners.select("source_company", normalized_tax_id("vat").alias("_tax")).where(F.col("_tax").isNotNull())
    shared = (
        tax.groupBy("source_company", "_tax")
        .agg(F.count(F.lit(1)).alias("_holders"))
        .where(F.col("_holders") > 1)
        .groupBy("source_company")
        .agg(F.sum("_holders").cast("bigint").alias("shared_tax_id"))
    )
    counts = partners.groupBy("source_company").agg(
        F.count(F.lit(1)).alias("partners"),
        F.count_if(email.isNull() | (F.trim(email) == "")).alias("no_email"),
        F.count_if(email.isNotNull() & (email != F.lower(F.trim(email)))).alias("untidy_email"),
        F.count_if(name.isNotNull() & ((name != F.trim(name)) | name.contains("  "))).alias("untidy_name"),
        F.count_if(~F.coalesce(F.col("active"), F.lit(False))).alias("inactive"),
    )
    return counts.join(shared, "source_company", "left").select(
        "source_company",
        "partners",
        "no_email",
        "untidy_email",
        "untidy_name",
        F.coalesce(F.col("shared_tax_id"), F.lit(0)).cast("bigint").alias("shared_tax_id"),
        "inactive",
    )
