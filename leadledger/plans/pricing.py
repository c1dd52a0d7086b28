"""Per-message pricing. Emails use a single rate card in USD; SMS use one rate card per country in UAH."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, when

from leadledger.functions.numbers import uah_to_usd
from leadledger.functions.predicates import EMAIL, SMS, is_billable_message
from leadledger.operators.periods import effective_lookup
from leadledger.operators.skew import salted_join
from leadledger.plans.attribution import get_customer_owners
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.tables import read_tables

# Join keys that identify each rate card in the combined table.
CARD_KEYS = ("action", "card_country")
_ANY_COUNTRY = ""


def _normalize_rate_card(
    rates: DataFrame, action: str, country: Column, price_col: str
) -> DataFrame:
    normalized = rates.withColumns(
        {"action": lit(action), "card_country": country, "price": col(price_col)}
    )
    return normalized.select(*CARD_KEYS, "dt_from", "dt_to", "seq", "price")


def email_card(email_rates: DataFrame) -> DataFrame:
    return _normalize_rate_card(email_rates, EMAIL, lit(_ANY_COUNTRY), "cost_usd")


def sms_card(sms_rates: DataFrame) -> DataFrame:
    return _normalize_rate_card(sms_rates, SMS, col("country"), "cost_uah")


def price_card(email_rates: DataFrame, sms_rates: DataFrame) -> DataFrame:
    """Union the email and SMS rate cards so a single join prices both. `price` is in each card's own currency."""
    return email_card(email_rates).unionByName(sms_card(sms_rates))


def read_price_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_card(*read_tables(spark, data_dir, "email_rates", "sms_rates"))


def with_card_keys(sends: DataFrame) -> DataFrame:
    """Add the `card_country` join key, derived from `action` and `country`."""
    return sends.withColumn(
        "card_country",
        when(col("action") == EMAIL, _ANY_COUNTRY).otherwise(col("country")),
    )


def with_rate(sends: DataFrame, card: DataFrame, date_col: str = "day") -> DataFrame:
    """Add a `rate` struct with the `seq` and `price` of the effective rate card row, or null if none matches."""
    return effective_lookup(
        with_card_keys(sends), card, date_col, CARD_KEYS, into="rate"
    ).drop("card_country")


def with_fx_rate(sends: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add `uah_per_usd`: the latest positive exchange rate on or before the row's `day`, or null if there is none."""
    quotes = fx_rates.filter(col("uah_per_usd") > 0).select(
        col("rate_date").alias("dt_from"),
        lit(None).cast("date").alias("dt_to"),
        "seq",
        "uah_per_usd",
    )
    joined = effective_lookup(sends, quotes, "day", by=[], into="quote")
    return joined.withColumn(
        "uah_per_usd", col("quote.uah_per_usd").cast("double")
    ).drop("quote")


def to_usd(price: Column, rules: Rules) -> Column:
    """Convert a price or sum of prices to a USD double. The row's `action` determines the source currency."""
    return when(col("action") == SMS, uah_to_usd(price, rules)).otherwise(
        price.cast("double")
    )


def price_messages(
    messages: DataFrame,
    touches: DataFrame,
    card: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return every email and SMS with its owner's country, rate card row and cost, regardless of who is billed."""
    sends = messages.filter(is_billable_message()).select(
        "id", col("subid").alias("crm_id"), "action", "date"
    )
    # Salt on the partition id too: duplicates of a message differ only in the partition they were read from.
    with_owner = salted_join(
        sends,
        get_customer_owners(touches),
        "crm_id",
        "left",
        spread_by=["id", spark_partition_id()],
    )
    return with_rate(with_owner, card, "date").select(
        "id",
        "action",
        "date",
        "country",
        col("rate.seq").alias("rate_seq"),
        to_usd(col("rate.price"), rules).alias("cost_usd"),
    )
