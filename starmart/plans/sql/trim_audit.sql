SELECT b.lo_bound, b.hi_bound, CAST(b.n_before AS BIGINT) AS n_before,
       CAST((SELECT count(*) FROM facts) AS BIGINT) AS n_after
FROM bounds b
