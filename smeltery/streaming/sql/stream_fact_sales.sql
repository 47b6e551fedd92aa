-- uses: fact_sales
SELECT * FROM fact_sales
