-- The most recent model record of each forecast.
SELECT forecast_id, model_id, created_date, model_type
FROM model_registry r
WHERE model_id = (SELECT MAX(model_id) FROM model_registry m WHERE m.forecast_id = r.forecast_id)
