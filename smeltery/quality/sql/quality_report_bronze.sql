-- uses: quality_report
SELECT * FROM quality_report WHERE layer = 'bronze'
