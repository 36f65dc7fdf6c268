SELECT airline, manufacturer, model, count(*) AS flights, count(DISTINCT tail_number) AS tails,
       count(*) / sum(count(*)) OVER (PARTITION BY airline) AS share,
       row_number() OVER (PARTITION BY airline ORDER BY count(*) DESC, manufacturer, model)::INT AS place
FROM us_types
GROUP BY airline, manufacturer, model
