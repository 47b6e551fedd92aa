-- uses: cleaned_demographics
SELECT * EXCLUDE (raw), TIMESTAMP '2025-01-01' AS dwh_create_date FROM cleaned_demographics
