-- uses: conversions_upsert as conversions, staging_sales
SELECT * FROM staging_sales
