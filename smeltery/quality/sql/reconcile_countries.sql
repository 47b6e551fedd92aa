-- uses: cleaned_locations
SELECT DISTINCT raw.cntry, cntry AS country FROM cleaned_locations ORDER BY ALL NULLS FIRST
