-- The current plan batch, when it differs from the latest published batch.
SELECT batch_id, latest_published
FROM (
    SELECT (SELECT MAX(batch_id) FROM plan_forecasts WHERE is_current) AS batch_id,
           (SELECT batch_id FROM forecast_publications
            ORDER BY published_date DESC, batch_id DESC LIMIT 1) AS latest_published
) g
WHERE batch_id IS NOT NULL AND batch_id IS DISTINCT FROM latest_published
