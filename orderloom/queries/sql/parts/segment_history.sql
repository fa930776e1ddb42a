WITH statements AS (
    SELECT customer_id, min(segment) AS segment, NULL::TIMESTAMP AS valid_from FROM feed_customers GROUP BY customer_id
    UNION ALL
    SELECT customer_id, last(segment ORDER BY change_id), changed_at
    FROM customer_updates
    GROUP BY customer_id, changed_at
), changes AS (
    SELECT * FROM statements
    WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR segment IS DISTINCT FROM lag(segment) OVER w
)
SELECT customer_id,
       (row_number() OVER w)::INTEGER AS period_no,
       segment,
       valid_from,
       lead(valid_from) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
