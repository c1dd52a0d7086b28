"""Business rules for filtering and valuing records."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from decimal import Decimal

# The countries in which leads are bought.
MARKETS = ("mx", "co", "es", "ro", "ph", "vn")


@dataclass(frozen=True)
class CountryLabels:
    """Tracker labels (`ts` and `campaign_group` values) that identify a country's valid campaigns."""

    traffic: tuple[str, ...]
    groups: tuple[str, ...]


def standard_labels(countries: Iterable[str] = MARKETS) -> dict[str, CountryLabels]:
    """Build labels using the tracker's naming convention: product line, then uppercase country code."""
    return {
        country: CountryLabels(
            traffic=(f"Broker {country.upper()}",),
            groups=(f"Broker {country.upper()}", f"Finance {country.upper()}"),
        )
        for country in countries
    }


def _lists_to_tuples(members: dict) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in members.items()
    }


@dataclass(frozen=True)
class Rules:
    """Rule values as they appear in the CRM, the tracker and other source systems. Strings must match exactly.

    Attributes:
        paid_source: `utm_source` of an affiliate-sourced touch.
        paid_channel: Tracker channel of an affiliate-sourced sale.
        lead_actions: Touch actions that count as a lead.
        retention_channels: Tracker channels used to re-engage existing customers.
        advertising_sources: `utm_source` values that identify paid traffic.
        labels: Valid campaign labels per country. Conversions with other labels are treated as noise.
        approved_status: Status of a payable partner charge.
        declined_status: Status of a declined partner charge.
        unknown_partner: Placeholder that web analytics reports for an unknown partner.
        delivered_status: Postback status of a delivered message.
        uah_per_usd: Fixed exchange rate for SMS prices.
    """

    paid_source: str = "CPA"
    paid_channel: str = "CPA"
    lead_actions: tuple[str, ...] = ("registration", "login")
    retention_channels: tuple[str, ...] = (
        "email",
        "sms",
        "push",
        "trafficback",
        "push-pwa",
    )
    advertising_sources: tuple[str, ...] = (
        "CPA",
        "google",
        "facebook",
        "tiktok",
        "bigo",
        "bing",
        "zalo",
    )
    labels: Mapping[str, CountryLabels] = field(default_factory=standard_labels)
    approved_status: int = 1
    declined_status: int = 3
    unknown_partner: str = "(not set)"
    delivered_status: str = "delivrd"
    uah_per_usd: Decimal = Decimal(41)

    def __post_init__(self) -> None:
        if self.uah_per_usd <= 0:
            raise ValueError(f"uah_per_usd must be positive, not {self.uah_per_usd}")

    @property
    def markets(self) -> tuple[str, ...]:
        return tuple(self.labels)

    @property
    def all_labels(self) -> CountryLabels:
        """The combined labels of all countries."""
        return CountryLabels(
            traffic=tuple(
                label for labels in self.labels.values() for label in labels.traffic
            ),
            groups=tuple(
                label for labels in self.labels.values() for label in labels.groups
            ),
        )

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse rules from a JSON object of overrides. Omitted attributes keep their defaults."""
        overrides = json.loads(text, parse_float=Decimal, object_hook=_lists_to_tuples)
        if not isinstance(overrides, dict):
            raise ValueError("the rules must be a JSON object")
        if isinstance(overrides.get("uah_per_usd"), int):
            overrides["uah_per_usd"] = Decimal(overrides["uah_per_usd"])
        defaults = vars(cls())
        for name, value in overrides.items():
            if name not in defaults:
                raise ValueError(f"there is no rule called {name}")
            if not isinstance(value, type(defaults[name])):
                raise ValueError(
                    f"{name} must be of the same kind as its default, {defaults[name]!r}"
                )
        if "labels" in overrides:
            overrides["labels"] = {
                country: CountryLabels(**labels)
                for country, labels in overrides["labels"].items()
            }
        return cls(**overrides)


DEFAULT_RULES = Rules()
