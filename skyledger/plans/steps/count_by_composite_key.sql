SELECT airline, manufacturer, model, count(*) AS flights FROM us_types GROUP BY ALL
