SELECT response_id, CAST(row_number() OVER (ORDER BY response_id) AS BIGINT) AS fact_key FROM facts
