-- uses: dated
WITH months AS (
    SELECT month_start,
           category,
           sum(order_revenue) AS exact_revenue,
           exact_revenue::VARCHAR::DOUBLE AS revenue,
           sum(quantity::DECIMAL(19, 0) * try_cast(unit_price AS DECIMAL(14, 4)))::VARCHAR::DOUBLE AS list_value,
           sum(quantity)::DOUBLE AS units
    FROM dated
    WHERE order_revenue IS NOT NULL
    GROUP BY month_start, category
), compared AS (
    SELECT this.*,
           prev.revenue AS previous,
           (this.exact_revenue - prev.exact_revenue)::DOUBLE AS revenue_change,
           prev.revenue * (this.units / nullif(prev.units, 0)) AS at_new_volume,
           prev.revenue * (this.list_value / nullif(prev.list_value, 0)) AS at_new_mix
    FROM months this
    LEFT JOIN months prev
      ON prev.category IS NOT DISTINCT FROM this.category AND prev.month_start + INTERVAL 1 MONTH = this.month_start
)
SELECT month_start,
       category,
       revenue,
       revenue_change,
       at_new_volume - previous AS volume_effect,
       at_new_mix - at_new_volume AS mix_effect,
       revenue - at_new_mix AS discount_effect
FROM compared
