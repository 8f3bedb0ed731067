-- Planned gross approvals per month from the current plan.
SELECT month_start, CAST(SUM(kpi_value) AS DOUBLE) AS plan_volume
    FROM plan_forecasts
    WHERE is_current AND kpi_category = 'gross TILA #'
    GROUP BY month_start
