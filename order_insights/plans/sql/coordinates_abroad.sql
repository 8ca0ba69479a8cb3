SELECT * FROM {{validate_all_tables}}
WHERE "column" IN ('geolocation_lat', 'geolocation_lng') AND "check" <> 'not_nullable'
