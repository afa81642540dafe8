WITH issues AS (
    SELECT *, translate(regexp_replace(forecast_text, '^ +| +$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS wording,
        CASE WHEN isfinite(temperature_high) THEN temperature_high END AS high
    FROM daily_outlooks
), steps AS (
    SELECT *, wording <> lag(wording) OVER day AS reworded, abs(high - lag(high IGNORE NULLS) OVER day) AS step
    FROM issues
    WINDOW day AS (PARTITION BY network_id, forecast_date ORDER BY issued_at)
)
SELECT network_id, forecast_date, count(*) AS issues, count(*) FILTER (reworded) AS text_changes,
    last(forecast_text ORDER BY issued_at) AS final_text,
    first(high ORDER BY issued_at) FILTER (high IS NOT NULL) AS first_high,
    last(high ORDER BY issued_at) FILTER (high IS NOT NULL) AS last_high, max(step) AS largest_step
FROM steps
GROUP BY ALL
