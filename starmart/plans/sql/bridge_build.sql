SELECT response_id, language_name FROM fact_languages
