, sized AS (
    SELECT *, count(*) OVER (PARTITION BY country_name, experience_band, devtype_name) AS n_role,
           count(*) OVER (PARTITION BY country_name, experience_band) AS n_band
    FROM facts
)
SELECT f.response_id,
       CASE WHEN f.n_role >= 30 THEN 'role' WHEN f.n_band >= 30 THEN 'experience' ELSE 'country' END AS peer_level,
       count(*) AS n_peers, count(*) FILTER (p.comp_usd < f.comp_usd) / count(*) AS share_below,
       quantile_cont(CAST(p.comp_usd AS DOUBLE), 0.5) AS peer_median
FROM sized f JOIN facts p
  ON p.country_name = f.country_name
 AND (p.experience_band = f.experience_band OR (f.n_role < 30 AND f.n_band < 30))
 AND (p.devtype_name = f.devtype_name OR f.n_role < 30)
GROUP BY ALL
