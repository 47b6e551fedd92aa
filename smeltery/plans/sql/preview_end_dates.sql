-- uses: preview_all_end_dates
SELECT *
FROM preview_all_end_dates
WHERE upper(rtrim(prd_key, ' ')) IN ('KI-FU-FU-70001-230', 'NV-HL-HL-70002')
