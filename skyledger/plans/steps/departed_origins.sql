SELECT coalesce(origin, '') AS origin FROM filter_year WHERE actual_departure <> ''
