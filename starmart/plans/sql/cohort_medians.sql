SELECT region,
       CAST(round(CAST(quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) FILTER (WHERE work_mode = 'Remote') AS DECIMAL(38,6)), 0) AS BIGINT) AS med_remote,
       CAST(round(CAST(quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) FILTER (WHERE work_mode = 'In-person') AS DECIMAL(38,6)), 0) AS BIGINT) AS med_inperson
FROM fgv GROUP BY region
