SELECT *, manufacturer || ' ' || model AS aircraft_type FROM us_types
