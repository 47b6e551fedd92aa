-- uses: cleaned_locations
SELECT raw.cid, cid AS cleaned FROM cleaned_locations
