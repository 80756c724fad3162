SELECT region,
       count(*) FILTER (WHERE experience_band = 'Junior (0-2)') AS n_junior,
       count(*) FILTER (WHERE experience_band = 'Expert (11+)') AS n_expert,
       CAST(round(CAST(quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) FILTER (WHERE experience_band = 'Junior (0-2)') AS DECIMAL(38,6)), 0) AS BIGINT) AS med_junior,
       CAST(round(CAST(quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) FILTER (WHERE experience_band = 'Expert (11+)') AS DECIMAL(38,6)), 0) AS BIGINT) AS med_expert,
       quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) FILTER (WHERE experience_band = 'Expert (11+)')
         / quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) FILTER (WHERE experience_band = 'Junior (0-2)') - 1 AS expert_premium
FROM fgv GROUP BY region
HAVING count(*) FILTER (WHERE experience_band = 'Junior (0-2)') >= 30 AND count(*) FILTER (WHERE experience_band = 'Expert (11+)') >= 30
