"""Game rules: 15 of 25 balls are drawn, and a 15-number bet wins with 11 to 15 hits."""

from math import comb

BALL_COUNT = 25
DRAW_SIZE = 15
BALLS = range(1, BALL_COUNT + 1)

# Prize tiers are identified by their number of hits.
PRIZE_TIERS = range(11, DRAW_SIZE + 1)
TOP_TIER = DRAW_SIZE

# Upper bound on distinct complete draws, regardless of the number of contests.
POSSIBLE_DRAWS = comb(BALL_COUNT, DRAW_SIZE)

# Any two draws share at least 15 + 15 - 25 balls.
OVERLAPS = range(2 * DRAW_SIZE - BALL_COUNT, DRAW_SIZE + 1)

QUINTET_SIZE = 5


def hit_probability(hits: int, marked: int = DRAW_SIZE) -> float:
    """Return the probability that a fair draw contains exactly `hits` of `marked` chosen balls."""
    return (
        comb(marked, hits)
        * comb(BALL_COUNT - marked, DRAW_SIZE - hits)
        / POSSIBLE_DRAWS
    )
