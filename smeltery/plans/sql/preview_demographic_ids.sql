-- uses: cleaned_demographics
SELECT raw.cid, cid AS cleaned FROM cleaned_demographics
