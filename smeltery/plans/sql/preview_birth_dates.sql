-- uses: cleaned_demographics
SELECT raw.cid, raw.bdate, bdate AS cleaned FROM cleaned_demographics
