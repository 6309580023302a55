-- uses: geo_by_zip
SELECT * FROM geo_by_zip
