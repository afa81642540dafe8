WITH effective AS (
    SELECT *, greatest(issued_at, valid_from) AS in_force_from
    FROM area_forecasts
    WHERE valid_from < valid_to AND issued_at < valid_to
)
SELECT forecast_id, network_id, area, issued_at, in_force_from,
    least(valid_to, min(in_force_from) OVER (PARTITION BY network_id, area ORDER BY issued_at
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS in_force_to,
    forecast_text
FROM effective
QUALIFY in_force_to > in_force_from
