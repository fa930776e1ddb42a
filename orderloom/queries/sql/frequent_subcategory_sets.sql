-- uses: silver
WITH RECURSIVE bought AS (
    SELECT DISTINCT customer_id, subcategory FROM silver WHERE subcategory IS NOT NULL
), held AS (
    SELECT customer_id, [subcategory] AS subcategories, count(DISTINCT customer_id) OVER () AS baskets FROM bought
    UNION ALL
    SELECT customer_id, list_append(held.subcategories, subcategory), baskets
    FROM held JOIN bought USING (customer_id)
    WHERE subcategory > held.subcategories[-1]
    QUALIFY count(*) OVER (PARTITION BY held.subcategories, subcategory) >= greatest(20, baskets / 200)
)
SELECT subcategories, len(subcategories)::INTEGER AS set_size, count(*) AS buyers, count(*) / baskets AS support
FROM held
WHERE len(subcategories) > 1
GROUP BY subcategories, baskets
