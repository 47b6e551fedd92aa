-- uses: cleaned_demographics
SELECT raw.cid, raw.gen, gen AS cleaned FROM cleaned_demographics
