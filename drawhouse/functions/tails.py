"""Tail probabilities for significance tests, accurate to roughly double precision."""

import math

_QUADRATURE_STEP = 0.5
_QUADRATURE_NODES = [(k + 0.5) * _QUADRATURE_STEP for k in range(13)]


def erfc(x: str) -> str:
    """Compute the complementary error function for x >= 0.

    Applies the midpoint rule to the integral form with a pole correction (Hunter and Regan, 1972).
    The error is relative, so very small p-values retain their precision.
    """
    square = f"pow({x}, 2)"
    terms = " + ".join(
        f"{math.exp(-t * t)!r}D / ({t * t!r}D + {square})" for t in _QUADRATURE_NODES
    )
    pole = f"if({x} < {math.pi / _QUADRATURE_STEP!r}D, 2 / (1 + exp({2 * math.pi / _QUADRATURE_STEP!r}D * {x})), 0D)"
    return f"({2 * _QUADRATURE_STEP / math.pi!r}D * {x} * exp(-{square}) * ({terms}) + {pole})"


def two_sided_normal_tail(z: str) -> str:
    """Compute the two-sided p-value of `z` under the standard normal distribution."""
    return erfc(f"(abs({z}) / {math.sqrt(2)!r}D)")


def chi_square_tail(statistic: str, dof: int) -> str:
    """Compute the chi-square upper tail as a finite sum. Requires even degrees of freedom."""
    if dof < 2 or dof % 2:
        raise ValueError(f"the degrees of freedom must be positive and even, not {dof}")
    half = f"({statistic} / 2D)"
    terms = " + ".join(
        f"pow({half}, {k}) / {math.factorial(k)}D" for k in range(dof // 2)
    )
    return f"least(1D, exp(ln({terms}) - {half}))"


def chi_square_tail_dynamic(statistic: str, dof: str) -> str:
    """Compute the chi-square upper tail for a column of degrees of freedom, odd or even.

    Starts from the tail for 0 or 1 degrees of freedom and adds a term for every two more.
    Terms are computed in log space.
    """
    half = f"({statistic} / 2D)"
    parity = f"({dof} % 2)"
    first_log_term = f"{parity} * (ln({half}) / 2 - ({math.lgamma(1.5)!r}D)) - {half}"
    initial = (
        f"struct({parity} * {erfc(f'sqrt({half})')} AS tail, {first_log_term} AS term)"
    )
    merge = f"struct(s.tail + exp(s.term) AS tail, s.term + ln({half} / (k + {parity} / 2)) AS term)"
    indices = f"slice(sequence(1, {dof}), 1, int({dof} div 2))"
    tail = f"aggregate({indices}, {initial}, (s, k) -> {merge}).tail"
    return f"CASE WHEN {statistic} = 0 THEN 1D WHEN {statistic} > 0 THEN least(1D, {tail}) END"


def bonferroni(p_value: str, test_count: int | str) -> str:
    """Multiply a p-value by the number of tests, capping it at 1 and preserving nulls."""
    return f"if({p_value} * {test_count} > 1, 1D, {p_value} * {test_count})"
