-- uses: silver
WITH levels AS (
    SELECT factor, level, coalesce(status IN ('Shipped', 'Delivered'), false) AS shipped, is_returned AS returned
    FROM silver UNPIVOT (level FOR factor IN (payment_method, category, segment))
), tallies AS (
    SELECT factor, outcome, level, count(*) FILTER (happened) AS yes, count(*) FILTER (NOT happened) AS no
    FROM levels UNPIVOT (happened FOR outcome IN (shipped, returned))
    GROUP BY ALL
), expected AS (
    SELECT *,
           (yes + no) * sum(yes) OVER w / sum(yes + no) OVER w AS expected_yes,
           (yes + no) * sum(no) OVER w / sum(yes + no) OVER w AS expected_no
    FROM tallies
    WINDOW w AS (PARTITION BY factor, outcome)
), tests AS (
    SELECT factor, unnest(['shipped', 'returned']) AS outcome
    FROM unnest(['payment_method', 'category', 'segment']) AS f (factor)
)
SELECT factor,
       outcome,
       coalesce(sum(yes + no), 0)::BIGINT AS order_count,
       count(level) AS level_count,
       CASE WHEN level_count > 1 THEN
           sum((yes - expected_yes) ** 2 / nullif(expected_yes, 0) + (no - expected_no) ** 2 / nullif(expected_no, 0))
       END AS chi_square,
       sqrt(chi_square / order_count) AS cramers_v
FROM tests LEFT JOIN expected USING (factor, outcome)
GROUP BY factor, outcome
