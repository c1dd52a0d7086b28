"""Filter predicates for feed rows. A row with a null in a filtered column never matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from leadledger.rules import CountryLabels, Rules

EMAIL = "email"
SMS = "sms"
PUSH = "push"
SALE = "sale"
AD_IMPRESSION = "ad_impression"


def is_false_or_null(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth when there are hundreds."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[: len(conditions) // 2]) | any_of(
        conditions[len(conditions) // 2 :]
    )


def is_lead(rules: Rules) -> Column:
    return col("action").isin(*rules.lead_actions)


def is_registration() -> Column:
    return col("action") == "registration"


def is_offer_click() -> Column:
    return col("action") == "click_offer"


def is_billable_message() -> Column:
    """Match email and SMS messages; push messages are free."""
    return col("action").isin(EMAIL, SMS)


def is_delivered(rules: Rules) -> Column:
    return col("postback_status") == rules.delivered_status


def is_sale() -> Column:
    return col("status") == SALE


def in_paid_channel(rules: Rules) -> Column:
    return col("sub_id_4") == rules.paid_channel


def in_retention_channel(rules: Rules) -> Column:
    return col("sub_id_4").isin(*rules.retention_channels)


def _matches_labels(labels: CountryLabels) -> Column:
    return col("ts").isin(*labels.traffic) & col("campaign_group").isin(*labels.groups)


def has_known_labels(rules: Rules) -> Column:
    """Noise filter: match rows whose traffic and campaign group labels are both configured, for any country."""
    return _matches_labels(rules.all_labels)


def has_own_country_labels(rules: Rules) -> Column:
    """Strict noise filter: match rows whose labels are both configured for the conversion's own country."""
    return any_of(
        [
            (col("country") == country) & _matches_labels(labels)
            for country, labels in rules.labels.items()
        ]
    )


def is_valid_sale(rules: Rules) -> Column:
    """Match sales from any channel that pass the noise filter."""
    return is_sale() & has_known_labels(rules)


def is_approved(rules: Rules) -> Column:
    return col("status") == rules.approved_status


def is_partner_impression(rules: Rules) -> Column:
    """Match ad impression revenue rows with a known partner."""
    return (col("event_name") == AD_IMPRESSION) & (
        col("aff_id") != rules.unknown_partner
    )
