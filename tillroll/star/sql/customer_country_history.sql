WITH sightings AS (
    SELECT customer_id, ts, min(country) AS place
    FROM ${typed_staging}
    WHERE live AND customer_id IS NOT NULL AND country IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), moves AS (
    SELECT * FROM sightings QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY customer_id ORDER BY ts)
)
SELECT customer_id, (row_number() OVER own)::INTEGER AS version, place AS country,
    ts AS valid_from, lead(ts) OVER own AS valid_to
FROM moves
WINDOW own AS (PARTITION BY customer_id ORDER BY ts)
