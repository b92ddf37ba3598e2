"""SQL expressions for exact ratios and monetary totals."""


def ratio_half_up(numerator: str, denominator: str, decimals: int) -> str:
    """Return the ratio of two counts as a double with `decimals` places; null on division by zero.

    Half-up rounding uses integer arithmetic so that floating-point error cannot affect ties.
    """
    scale = 10**decimals
    dividend, divisor = (
        f"cast({count} AS decimal(25,0))" for count in (numerator, denominator)
    )
    scaled_ratio = f"({dividend} * {2 * scale} + {divisor}) DIV ({divisor} * 2)"
    return f"if({divisor} > 0, ({scaled_ratio}) / {scale}D, NULL)"


def percentage(part: str, total: str) -> str:
    """Return 100 * part / total rounded to four decimal places, or null if the total is 0."""
    return ratio_half_up(f"100 * ({part})", total, 4)


def money_total(total: str) -> str:
    """Cast a sum to the standard decimal type for monetary totals, defaulting null to 0."""
    return f"cast(coalesce({total}, 0) AS decimal(28,2))"
