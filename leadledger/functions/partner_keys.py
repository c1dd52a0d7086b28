"""Partner keys, `<network>_<affiliate>`. Both parts stay strings because affiliate ids exceed double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_replace, substring_index


def network_of(partner_id: Column | str) -> Column:
    """Extract the network: the prefix before the first underscore, or the whole key if there is none."""
    return substring_index(partner_id, "_", 1)


def partner_key(network: Column | str, affiliate: Column | str) -> Column:
    """Build the key, stripping the `.0` that spreadsheets append to numbers. A null affiliate yields `<network>_`."""
    normalized_affiliate = regexp_replace(coalesce(affiliate, lit("")), r"\.0\z", "")
    return concat(network, lit("_"), normalized_affiliate)
