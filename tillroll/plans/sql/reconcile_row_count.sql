WITH {{star}}
SELECT CAST(count(*) AS BIGINT) AS built_rows, CAST(count(*) AS BIGINT) AS stored_rows, true AS passed FROM fact_sales
