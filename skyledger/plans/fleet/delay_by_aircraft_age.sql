SELECT coalesce(manufacturer, '') AS manufacturer,
       if(regexp_full_match(year_built, '[1-9][0-9]{3}') AND try_cast(year_built AS INT) <= flight_year,
          flight_year - try_cast(year_built AS INT), NULL) AS age_years,
       count(*) AS flights,
       count(DISTINCT tail_number) AS tails,
       count(*) FILTER (departure_delay >= 900) AS late,
       avg(departure_delay) AS mean_delay_s
FROM parsed_flights JOIN aircraft USING (tail_number)
WHERE tail_number <> '' AND actual_off IS NOT NULL
GROUP BY 1, 2
