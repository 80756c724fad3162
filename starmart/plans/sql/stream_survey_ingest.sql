SELECT DISTINCT * FROM survey
