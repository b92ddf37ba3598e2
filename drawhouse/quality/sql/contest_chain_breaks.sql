WITH judged AS (
    SELECT
        this.contest_number,
        this.draw_date AS draw_dt,
        this.previous_contest_number != this.contest_number - 1 AS previous_number,
        this.next_contest_number != this.contest_number + 1 AS next_number,
        this.next_draw_date != later.draw_date AS next_draw_moved,
        this.draw_date > later.draw_date AS next_drawn_earlier
    FROM landed_documents this
    LEFT JOIN landed_documents later ON later.contest_number = this.contest_number + 1
)
SELECT contest_number, rule_cd, draw_dt
FROM judged
UNPIVOT (broken FOR rule_cd IN (previous_number, next_number, next_draw_moved, next_drawn_earlier))
WHERE broken
