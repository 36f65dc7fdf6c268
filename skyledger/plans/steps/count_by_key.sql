SELECT origin, count(*) AS departures FROM departed_origins GROUP BY origin
