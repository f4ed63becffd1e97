"""Z-scores from additive sums, avoiding the catastrophic cancellation of the textbook formula.

Sums of squares can be updated incrementally, as a sliding window requires, but in floating point
they lose the variance of amounts that are large and close together. Here they are exact integers.
Summing the squares of 18-digit amounts can overflow a 38-digit decimal, so each amount in cents is
split into two limbs, ``high * LIMB_BASE + low``, and the products of the limbs are summed.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LIMB_BASE = 10**9
_EXACT_INTEGER_TYPE = "decimal(38,0)"


def _split_into_limbs(amount: Column) -> tuple[Column, Column]:
    cents = (amount * 100).cast("bigint")
    return F.call_function("div", cents, F.lit(LIMB_BASE)), cents % LIMB_BASE


def moment_terms(amount: Column) -> dict[str, Column]:
    """Return one amount's contribution to each of the sums that ``z_score`` needs."""
    high, low = _split_into_limbs(amount)
    terms = {
        "high": high,
        "low": low,
        "high_high": high * high,
        "high_low": high * low,
        "low_low": low * low,
    }
    return {
        "amounts": amount.isNotNull().cast("bigint"),
        **{name: term.cast("decimal(18,0)") for name, term in terms.items()},
    }


def z_score(amount: Column, sums: Mapping[str, Column]) -> Column:
    """Compute ``(amount - mean) / sample standard deviation`` over a sample that includes ``amount``.

    ``sums`` holds the sample's totals of ``moment_terms``. They are centered on ``amount`` exactly
    before conversion to floating point. The score is null with fewer than two distinct amounts.
    """
    count = sums["amounts"]
    amount_limbs = dict(zip(("high", "low"), _split_into_limbs(amount)))

    def sum_deviations(limb: str) -> Column:
        return sums[limb] - count.cast(_EXACT_INTEGER_TYPE) * amount_limbs[limb]

    def sum_centered_products(limb_a: str, limb_b: str) -> Column:
        raw_sum = sums[f"{limb_a}_{limb_b}"]
        return (
            raw_sum
            - sums[limb_a] * amount_limbs[limb_b]
            - sum_deviations(limb_b) * amount_limbs[limb_a]
        )

    high_order_terms = (
        sum_centered_products("high", "high") * LIMB_BASE
        + sum_centered_products("high", "low") * 2
    )
    exact_sum_squares = F.try_add(
        F.try_multiply(high_order_terms, F.lit(LIMB_BASE)),
        sum_centered_products("low", "low"),
    )
    # If the exact sum overflows 38 digits, the low-limb products are far below the precision of a double.
    sum_squares = F.coalesce(
        exact_sum_squares.cast("double"), high_order_terms.cast("double") * LIMB_BASE
    )
    total_deviation = (
        -sum_deviations("high") * LIMB_BASE - sum_deviations("low")
    ).cast("double")
    variance = F.try_divide(
        sum_squares - F.try_divide(total_deviation**2, count), count - 1
    )
    return F.try_divide(total_deviation, count * F.sqrt(variance))
