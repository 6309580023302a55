SELECT *
FROM (VALUES ('0-50', -1, 50), ('50-150', 50, 150), ('150-300', 150, 300), ('300-600', 300, 600),
             ('600-1000', 600, 1000), ('1000+', 1000, 'infinity'::DOUBLE)) AS bands (distance_band, above_km, up_to_km)
