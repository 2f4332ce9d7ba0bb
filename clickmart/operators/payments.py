"""Money received: against the sales in the CRM, and against the campaigns that brought it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.predicates import is_purchase, to_day
from clickmart.operators.quality import leads_current_state
from clickmart.rules import DEFAULT_RULES, Rules
from clickmart.sources.schemas import UTM


def payments_once(payments: DataFrame) -> DataFrame:
    """Each payment once, however often the provider sent its notice."""
    return payments.dropDuplicates(["payment_id"])


def lead_payment_reconciliation(leads: DataFrame, payments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per lead that is a sale or has a payment: the sale's amount, what was paid,
    and the difference.

    Below 0 money is still due; above 0 no sale explains it. Payments without a lead
    share one row. Both sides are one row per lead before they meet, so payments without
    a lead don't gather in one task.
    """
    sale = is_purchase(rules=rules)
    none = F.lit(None)
    known = leads_current_state(leads.where(F.col("lead_id").isNotNull()), rules).select(
        "lead_id", F.lit(True).alias("in_crm"), sale.alias("is_sale"), F.when(sale, F.col("amount")).alias("sale_amount"),
        none.cast("bigint").alias("paid"), none.cast("timestamp_ntz").alias("last_paid_at"))
    paid = payments_once(payments).groupBy("lead_id").agg(F.sum("amount").alias("paid"), F.max("paid_at").alias("last_paid_at")).select(
        "lead_id", F.lit(False).alias("in_crm"), F.lit(False).alias("is_sale"), none.cast("bigint").alias("sale_amount"), "paid", "last_paid_at")
    both = known.unionByName(paid).groupBy("lead_id").agg(
        *[F.max(c).alias(c) for c in ("in_crm", "is_sale", "sale_amount", "paid", "last_paid_at")])
    zero = F.lit(0).cast("bigint")
    return both.where("is_sale or last_paid_at is not null").select(
        "lead_id", "in_crm", "is_sale", "sale_amount", F.coalesce("paid", zero).alias("paid_amount"),
        (F.coalesce("paid", zero) - F.coalesce("sale_amount", zero)).alias("difference"), "last_paid_at")


def campaign_cash_mart(attributed: DataFrame, payments: DataFrame, ads: DataFrame) -> DataFrame:
    """Payments and refunds per day the money moved and utm triple of the credited click,
    beside that day's spend.

    Payments of leads without credit have a triple of nulls. They are summed up per lead
    and day before they meet the attributed visitors.
    """
    positive, negative = F.col("amount") > 0, F.col("amount") < 0
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    daily = payments_once(payments).groupBy("lead_id", to_day("paid_at").alias("cash_date")).agg(
        F.count_if(positive).alias("payments_count"), F.coalesce(F.sum(F.when(positive, F.col("amount"))), zero).alias("received"),
        F.coalesce(F.sum(F.when(negative, -F.col("amount"))), zero).alias("refunded"))
    credit = attributed.where(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        F.min(F.struct("visitor_id", *UTM)).alias("click"))
    sums = ["payments_count", "received", "refunded"]
    cash = daily.join(credit, "lead_id", "left").select("cash_date", *[F.col(f"click.{c}") for c in UTM], *sums, none.alias("total_cost"))
    spend = ads.select(F.col("campaign_date").alias("cash_date"), *UTM, *[zero.alias(c) for c in sums], F.col("daily_spent").alias("total_cost"))
    return cash.unionByName(spend).groupBy("cash_date", *UTM).agg(*[F.sum(c).alias(c) for c in [*sums, "total_cost"]])
