-- uses: cleaned_locations
SELECT raw.cid, raw.cntry, cntry AS cleaned FROM cleaned_locations
