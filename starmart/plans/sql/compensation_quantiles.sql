SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9]) AS p, unnest(qu) AS q_usd, unnest(qa) AS q_adj
FROM (SELECT (SELECT quantile_cont(CAST(comp_usd AS DOUBLE), [0.1, 0.25, 0.5, 0.75, 0.9]) FROM facts) AS qu,
             (SELECT quantile_cont(CAST(comp_adjusted AS DOUBLE), [0.1, 0.25, 0.5, 0.75, 0.9]) FROM facts WHERE comp_adjusted IS NOT NULL) AS qa) x
