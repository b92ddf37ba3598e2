"""Ball sets encoded as integer bitmasks.

Ball 1 is the most significant of 25 bits. The overlap of two draws is `bit_count(a & b)`. For sets
of equal size, descending bitmask order matches the lexicographic order of their sorted balls.
"""

from itertools import compress, product

from drawhouse.game import BALL_COUNT, BALLS, DRAW_SIZE

ALL_BALLS_MASK = (1 << BALL_COUNT) - 1
ALL_BALLS_ARRAY = f"sequence(1, {BALL_COUNT})"


def is_ball(number: str) -> str:
    """Check whether a number is in the valid ball range. Null input yields null."""
    return f"({number} >= 1 AND {number} <= {BALL_COUNT})"


def to_ball_set(numbers: str) -> str:
    """Encode an array of balls as a bitmask, ignoring duplicates, nulls and out-of-range values."""
    bit = f"if({is_ball('ball')}, shiftleft(1, {BALL_COUNT} - ball), 0)"
    return f"aggregate({numbers}, 0, (packed, ball) -> packed | {bit})"


def holds(ball_set: str, ball: str) -> str:
    """Check whether a ball set contains the given ball."""
    return f"((shiftright({ball_set}, {BALL_COUNT} - {ball}) & 1) = 1)"


def _bitmask_lookup_array(balls: range) -> str:
    """Build a constant lookup array mapping each bit pattern over `balls` to the balls it encodes."""
    patterns = product((False, True), repeat=len(balls))
    return f"from_json('{[list(compress(balls, bits)) for bits in patterns]}', 'array<array<int>>')"


def ball_set_to_array(ball_set: str) -> str:
    """Decode a bitmask into an array of balls in ascending order.

    Looks up five bits at a time, which, unlike `filter`, supports whole-stage code generation.
    """
    groups = (BALLS[start : start + 5] for start in range(0, BALL_COUNT, 5))
    lookups = (
        f"{_bitmask_lookup_array(group)}[shiftright({ball_set}, {BALL_COUNT - group[-1]}) & 31]"
        for group in groups
    )
    return f"concat({', '.join(lookups)})"


def is_complete_draw(numbers: str, ball_set: str) -> str:
    """Check whether an array consists of exactly 15 distinct balls, given its bitmask."""
    return f"(size({numbers}) = {DRAW_SIZE} AND bit_count({ball_set}) = {DRAW_SIZE})"
