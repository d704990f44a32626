SELECT strftime(ts, '%Y-%m') AS month,
    round(coalesce(sum(amount) FILTER (live AND customer_id IS NOT NULL), 0), 2) AS identified_revenue,
    round(coalesce(sum(amount) FILTER (live AND customer_id IS NULL), 0), 2) AS anonymous_revenue,
    round(coalesce(sum(abs(amount)) FILTER (cancelled), 0), 2) AS cancelled_amount,
    identified_revenue + anonymous_revenue - cancelled_amount AS net_revenue
FROM ${typed_staging}
WHERE ts IS NOT NULL AND price > 0 AND (cancelled AND qty IS NOT NULL OR live AND qty > 0)
GROUP BY 1
