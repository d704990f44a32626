SELECT count(*) FILTER (cancelled) AS number_of_cancelled_orders FROM ${typed_staging}
