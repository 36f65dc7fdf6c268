-- Distance is first regressed out of both delays; the slope between what is left of them is the
-- departure slope of the full fit (Frisch-Waugh-Lovell).
WITH used AS (
    SELECT carrier_code, departure_delay AS x, arrival_delay AS y, distance AS z
    FROM parsed_flights
    WHERE carrier_code <> '' AND distance > 0 AND delay_ms IS NOT NULL
    WINDOW carrier AS (PARTITION BY carrier_code)
    QUALIFY count(*) OVER carrier >= 30
        AND pow(covar_pop(x, z) OVER carrier, 2) < (1 - 1e-12) * var_pop(x) OVER carrier * var_pop(z) OVER carrier
), partialled AS (
    SELECT *, x - z * regr_slope(x, z) OVER carrier AS x_left, y - z * regr_slope(y, z) OVER carrier AS y_left
    FROM used
    WINDOW carrier AS (PARTITION BY carrier_code)
), half_fitted AS (
    SELECT *, regr_slope(y_left, x_left) OVER (PARTITION BY carrier_code) AS b FROM partialled
)
SELECT carrier_code, count(*) AS flights,
       avg(y - b * x - c * z) AS intercept_s,
       any_value(b) AS departure_slope,
       any_value(c) AS distance_slope,
       stddev_pop(y - b * x - c * z) AS rmse_s
FROM (SELECT *, regr_slope(y - b * x, z) OVER (PARTITION BY carrier_code) AS c FROM half_fitted)
GROUP BY carrier_code
