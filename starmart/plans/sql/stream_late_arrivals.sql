, drops AS (
    SELECT arrived_at, max(max(submitted_at)) OVER (
        ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 24 HOUR AS watermark
    FROM answer_deliveries GROUP BY arrived_at
)
SELECT delivery_id, ResponseId AS response_id, submitted_at, arrived_at, watermark,
       coalesce(submitted_at < watermark, false) AS is_late
FROM answer_deliveries JOIN drops USING (arrived_at)
